"""Format conversations as prefix trees of tokens.

Conversations that begin with the same turns share them: every distinct
beginning is a node of a tree, and its last turn is emitted once, parents before
children and siblings in a fixed order (depth first). A token's position id
counts the tokens from the start of its conversation, not of the tree, and it
may attend to its own node and to the listed intervals of the nodes above, so
one pass over the tree trains on every conversation in it.

A turn is written as ``<|role|>``, a line end, its text and ``<|end|>``. Inside
texts and roles every ``<`` and every backslash is preceded by a backslash, so
no text can imitate a mark, and ``read_turns`` restores the turns exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from churnlens.llm.staging import Workspace

#: Turns encoded or decoded at once; the tokenizer holds far more than their ids while it works on them.
TURNS_HELD = 256

_TURN = re.compile(r"<\|((?:[^\\<]|\\.)*?)\|>\n((?:[^\\<]|\\.)*)<\|end\|>", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\<").replace("|>", "|\\>")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """What stands before a turn's text, the text and what follows it, as written."""
    return f"<|{escape(role)}|>\n", escape(text), "<|end|>"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``TURNS_HELD``."""
    for batch in batches:
        for at in range(0, len(batch), TURNS_HELD):
            yield batch.slice(at, TURNS_HELD)


def _tokenised(nodes: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds ``input_ids`` and ``loss``, the range of ids to learn (that of an assistant's text)."""
    names = [c for c in nodes.columns if c not in ("role", "text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.encode_special_tokens = True
        for batch in _in_parts(batches):
            ids, first, last = [], [], []
            roles = batch.column("role").to_pylist()
            parts = [turn_parts(*turn) for turn in zip(roles, batch.column("text").to_pylist())]
            encoded = iter(tokenizer.encode_batch([p for turn in parts for p in turn], add_special_tokens=False))
            for role, head, body, tail in zip(roles, encoded, encoded, encoded):
                ids.append(head.ids + body.ids + tail.ids)
                first.append(len(head.ids))
                last.append(len(head.ids) + (len(body.ids) if role == "assistant" else 0))
            new = [pa.array(ids, pa.list_(pa.int32())), pa.array(first, pa.int64()), pa.array(last, pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *new], [*names, "input_ids", "loss_from", "loss_to"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.select(names).schema)
    return nodes.mapInArrow(encode, f"{kept}, input_ids array<int>, loss_from long, loss_to long")


def prefix_trees(conversations: DataFrame, tokenizer_path: str) -> tuple[DataFrame, DataFrame]:
    """Trees of all conversations, and the node that each conversation ends in.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows are
    ordered by turn, equal turns by role and text, and null roles and texts
    count as empty. The first result has one row per node: ``tree``, ``node``,
    ``offset`` (its first token's place in the tree's depth-first token stream),
    ``position`` (its first token's position id), ``input_ids``, ``loss_from``
    and ``loss_to`` (the ids of the node to learn) and ``attends`` (the
    intervals of the tree's stream that the node sees before itself, root first).
    The second has ``conv_id`` and ``nodes``, from the root to its last turn.
    """
    workspace = Workspace(conversations.sparkSession, "chat")
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    link = lambda above, t: F.sha2(F.concat_ws("\x00", above, F.sha2(t["role"], 256), F.sha2(t["text"], 256)), 256)
    extend = lambda path, t: F.concat(path, F.array(F.substring(link(F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit("")), t), 1, 32)))
    talks = workspace.write(talks.withColumn("nodes", F.aggregate("turns", F.array().cast("array<string>"), extend)), "talks")

    each = talks.select("nodes", F.posexplode("turns").alias("depth", "said")).select(
        F.col("nodes")[F.col("depth")].alias("node"), F.slice("nodes", F.lit(1), F.col("depth") + 1).alias("path"), "said.role", "said.text"
    )
    distinct = each.groupBy("node").agg(F.first("path").alias("path"), F.first("role").alias("role"), F.first("text").alias("text"))
    encoded = _tokenised(distinct.select(F.col("path")[0].alias("tree"), "node", "path", "role", "text"), tokenizer_path)
    nodes = workspace.write(encoded.withColumn("length", F.size("input_ids").cast("long")), "nodes")

    placed = workspace.write(_depth_first(nodes.select("tree", "node", "path", "length")), "placed")
    steps = talks.select("conv_id", F.posexplode("nodes").alias("depth", "node")).join(placed.select("node", "offset", "length"), "node")
    whole = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "offset", "length", "node"))).alias("way"))
    before = F.transform(F.slice("way", F.lit(1), F.col("at")), lambda s: F.struct(s["depth"], s["offset"], s["length"]))
    seen = whole.select("way", F.posexplode("way").alias("at", "own")).where("at > 0").select("own.node", before.alias("seen"))
    seen = seen.groupBy("node").agg(F.first("seen").alias("seen"))
    seen = seen.withColumn("position", F.aggregate("seen", F.lit(0).cast("long"), lambda n, s: n + s["length"]))
    interval = lambda s: F.struct(s["offset"].alias("start"), (s["offset"] + s["length"]).alias("end"))
    attends = F.transform(F.coalesce("seen", F.array().cast("array<struct<depth:int,offset:bigint,length:bigint>>")), interval)
    trees = (
        nodes.drop("path", "length")
        .join(placed.select("node", "offset"), "node")
        .join(seen, "node", "left")
        .select("tree", "node", "offset", F.coalesce("position", F.lit(0)).alias("position"), "input_ids", "loss_from", "loss_to", attends.alias("attends"))
    )
    trees = workspace.write(trees, "trees")
    ends = workspace.write(talks.select("conv_id", "nodes"), "ends")
    workspace.remove("talks", "nodes", "placed")
    return trees, ends


def _depth_first(nodes: DataFrame, parts: int = 64) -> DataFrame:
    """Adds ``offset``: the tokens emitted before a node in its tree.

    Sorting by path is depth-first order. A large tree is summed in parts, one
    for each leading character of its second turns, and the parts' totals, a
    small table, give every part its first offset.
    """
    key = F.concat_ws("", "path")
    part = F.when(F.size("path") > 1, F.substring(F.try_element_at("path", F.lit(2)), 1, 2)).otherwise("")
    split = nodes.withColumn("part", part).withColumn("order", key)
    totals = split.groupBy("tree", "part").agg(F.sum("length").alias("tokens"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("tree", "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("tree", "part").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    summed = split.withColumn("inside", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    return summed.join(firsts, ["tree", "part"]).withColumn("offset", F.col("first") + F.col("inside")).drop("part", "order", "first", "inside")


def read_back(trees: DataFrame, ends: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every conversation as the trees hold it: ``conv_id``, ``formatted`` and ``learned``, the text under the loss mask.

    Texts come from the nodes' ids alone, in the order of their position ids.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        for batch in _in_parts(batches):
            spans = list(zip(batch.column("input_ids").to_pylist(), batch.column("loss_from").to_pylist(), batch.column("loss_to").to_pylist()))
            whole = tokenizer.decode_batch([ids for ids, _, _ in spans], skip_special_tokens=False)
            learned = tokenizer.decode_batch([ids[a:b] for ids, a, b in spans], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(whole, pa.string()), pa.array(learned, pa.string())], ["node", "whole", "learned"])

    texts = trees.select("node", "input_ids", "loss_from", "loss_to").mapInArrow(decode, "node string, whole string, learned string")
    texts = texts.join(trees.select("node", "position"), "node")
    said = ends.select("conv_id", F.explode("nodes").alias("node")).join(texts, "node")
    ordered = said.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "whole", "learned"))).alias("parts"))
    joined = lambda c: F.concat_ws("", F.transform("parts", lambda p: p[c])).alias({"whole": "formatted"}.get(c, c))
    return ordered.select("conv_id", joined("whole"), joined("learned"))
