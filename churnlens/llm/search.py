"""Ranked lexical search of a whole corpus for a table of items.

Only an item's own terms matter for its scores. Every document is therefore
reduced to its bag: the terms that any item holds, how often each occurs, and a
number for the document's length. Documents with the same bag have the same
score for every item, so each class of equal bags is scored once and its members
take its place in the ranking by ascending id. Copies, however many, cost a
single scoring.

Items are searched in blocks whose vocabulary fits every worker.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.staging import Workspace

#: Characters and items that are searched for at once.
BLOCK_CHARS, BLOCK_ITEMS = 2_000_000, 5_000
#: Scores that a task holds at once.
SCORES_HELD = 1 << 21

#: Digits, letters and everything beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: A long text's pieces, none of which ends within a term.
PIECE = re.compile(rb"(?s).{1,1000000}[0-9a-z\x80-\xff]*")


def term_counts(text: str | None) -> Counter[bytes]:
    """Occurrences of every term of a text; only A to Z are lower-cased."""
    found: Counter[bytes] = Counter()
    for piece in PIECE.finditer((text or "").encode().lower()):
        found.update(TERM.findall(piece[0]))
    return found


@dataclass
class ItemIndex:
    """For each term of the vocabulary, the items that hold it and how often."""

    keys: list[tuple]
    vocabulary: dict[bytes, int]
    first: np.ndarray
    item: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, items: list[tuple]) -> ItemIndex:
        """Index ``items``, tuples of a key and a text."""
        vocabulary: dict[bytes, int] = {}
        postings = [(vocabulary.setdefault(t, len(vocabulary)), i, n) for i, (_, text) in enumerate(items) for t, n in term_counts(text).items()]
        term, item, count = np.array(sorted(postings), np.int64).reshape(-1, 3).T
        return cls([key for key, _ in items], vocabulary, np.searchsorted(term, np.arange(len(vocabulary) + 1)), item, count)


def bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text, with repeats) and ``bag`` (numbers and counts of the vocabulary's terms)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                terms = term_counts(text.as_py())
                sizes.append(terms.total())
                found.append(np.array(sorted((known[t], terms[t]) for t in known.keys() & terms.keys()), "<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, bag binary")


def documents_with(found: DataFrame, terms: int) -> np.ndarray:
    """Number of documents that hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("bag").to_pylist()), "<u4")[::2]
            total += np.bincount(held, minlength=terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "documents"])

    counted = found.select("bag").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    out = np.zeros(terms, np.int64)
    for row in counted.collect():
        out[row["term"]] = row["documents"]
    return out


def best_classes(classes: DataFrame, index: ItemIndex, weights: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best classes (``bag``, ``m``, ``first`` member, ``class_key``) of each item, by score and first member."""
    shared = classes.sparkSession.sparkContext.broadcast((index.first, index.item, index.count, weights, len(index.keys)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, item, count, weights, items = shared.value
        step = max(1, SCORES_HELD // items)
        top = np.zeros((4, 0), np.int64)  # item, score, first member, class key
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                found = part.column("bag").to_pylist()
                term, tf = np.frombuffer(b"".join(found), "<u4").reshape(-1, 2).T.astype(np.int64)
                row = np.repeat(np.arange(len(found)), [len(b) // 8 for b in found])
                value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * part.column("m").to_numpy()[row]))
                scores = np.zeros((len(found), items), np.int64)
                width = first[term + 1] - first[term]
                for some in np.array_split(np.arange(len(term)), int(width.sum()) // SCORES_HELD + 1):
                    wide = width[some]
                    place = np.arange(wide.sum()) + np.repeat(first[term[some]] - np.cumsum(wide) + wide, wide)
                    np.add.at(scores.reshape(-1), np.repeat(row[some] * items, wide) + item[place], np.repeat(value[some], wide) * count[place])
                least = np.partition(scores, -k, axis=0)[-k] if len(scores) >= k else np.zeros(items, np.int64)
                doc, own = np.nonzero((scores > 0) & (scores >= least))
                new = np.stack([own, scores[doc, own], part.column("first").to_numpy()[doc], part.column("class_key").to_numpy()[doc]])
                top = np.concatenate([top, new], axis=1)
                top = top[:, np.lexsort((top[2], -top[1], top[0]))]
                top = top[:, np.arange(top.shape[1]) - np.searchsorted(top[0], top[0]) < k]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in top], ["item", "score", "first", "class_key"])

    found = classes.mapInArrow(score, "item long, score long, first long, class_key long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def search_block(docs: DataFrame, items: list[tuple], k: int, workspace: Workspace, name: str) -> DataFrame:
    """``ranked_search`` for a list of keys and texts that fits every worker."""
    spark = docs.sparkSession
    index = ItemIndex.of(items)
    found = workspace.write(bags(docs, index.vocabulary), f"bags{name}")
    documents, terms = found.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    with_term = documents_with(found, len(index.vocabulary))
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * with_term + 1))).astype(np.int64)

    long_text = F.expr(f"cast(n as decimal(19)) * {25 * documents} div {terms or 1}").cast("long")
    placed = found.where("doc_id is not null and length(bag) > 0").select("doc_id", "bag", (long_text + 75).alias("m"))
    placed = placed.withColumn("class_key", F.xxhash64("bag", "m"))
    classes = placed.groupBy("class_key", "bag", "m").agg(F.min("doc_id").alias("first"))
    best = workspace.write(best_classes(classes, index, weights, k), f"best{name}")

    chosen = placed.join(F.broadcast(best.select("class_key").distinct()), "class_key", "left_semi")  # at most k of each item of the block
    by_id = Window.partitionBy("class_key", "bag", "m").orderBy("doc_id")
    members = chosen.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k)
    members = members.select("class_key", "doc_id", F.first("doc_id").over(by_id).alias("first"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = best.join(members, ["class_key", "first"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    keys = spark.createDataFrame([(i, key) for i, key in enumerate(index.keys)], "item long, item_id long")
    return ranked.join(F.broadcast(keys), "item").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that score highest for each item (``item_id``, ``text``).

    A document's score adds up, over the item's terms with repeats, the term's
    weight (a thousand times the logarithm of its rarity among documents) times
    its count, damped by itself and by the document's length relative to the
    mean; all of it is whole-number arithmetic, so that ranks never depend on the
    order of additions. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``; documents without any of the terms are never returned, and equal
    scores rank by ascending ``doc_id``.

    Null texts have no terms. Documents without ``doc_id`` count in all
    statistics but are not returned; every row of a repeated one is. Equal item
    rows are searched once; different texts under one ``item_id`` are ranked each
    by itself.
    """
    workspace = Workspace(docs.sparkSession, "search")
    asked = workspace.write(items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct(), "items")
    count, chars = asked.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        found.append(search_block(docs, [tuple(r) for r in part], k, workspace, str(block)))
    return reduce(DataFrame.unionAll, found)
