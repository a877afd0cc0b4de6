"""Remove byte strings that repeat anywhere in a corpus, with partial suffix arrays.

The full suffix array of a corpus fits no machine, and only matches of at least
``length`` bytes matter. Every stretch of ``length`` bytes has an anchor: the
short substring with the smallest hash inside it. Equal stretches have equal
anchors at equal places, so suffixes are compared only where an anchor occurs
twice, and a small table of hashes settles most of those: if all surroundings
of an anchor are equal, every stretch around it is a copy. The other
surroundings are sorted as suffixes, down to ``length`` bytes and then by their
place in the corpus. There the previous smaller position of a suffix is its
neighbour: the longest previous factor reaches ``length`` exactly if the
suffix before it shares that many bytes, and a later copy exists if the suffix
after it does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.hashing import RangeHasher, texts
from churnlens.llm.staging import Workspace, likely_in

#: Bytes of an anchor.
ANCHOR = 32
#: Surroundings of one anchor that a single task sorts; anchors with more are settled by a shuffle of their stretches.
SORTED_TOGETHER = 20_000
#: Bytes sorted in one array.
SORT_BYTES = 1 << 21
_PLACE = (1 << 31) - 1
_OFFSET = np.uint64(0x9E3779B97F4A7C15)
_ANCHORS = "doc_id long, first int, last int, anchor int, key long, around long"
_COPIED = "key long, around long, copied array<int>"


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def text_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of a run of texts: text, first and last start of the stretches an anchor stands for, its place and two hashes."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hasher, size = RangeHasher(data), min(ANCHOR, length)
    grams = hasher.windows(size)
    ranked = (grams & ~np.uint64(_PLACE)) | np.arange(len(grams), dtype=np.uint64)
    place = (smallest_ahead(ranked, length - size + 1) & np.uint64(_PLACE)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    inside = np.arange(len(place)) + length <= offsets[text + 1]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & inside)
    ends = np.flatnonzero(inside & np.concatenate((new[1:] | ~inside[1:], [True])))
    around = hasher.ranges(first, ends + length) ^ (place[first] - first).astype(np.uint64) * _OFFSET
    return text[first], first, ends, place[first], grams[place[first]], around


def surroundings_hash(part: np.ndarray, anchor: int) -> int:
    """The last of ``text_anchors`` for one anchor, from its surroundings and its place in them."""
    whole = RangeHasher(part).ranges(np.array([0]), np.array([len(part)]))
    return int((whole ^ np.array([anchor], np.uint64) * _OFFSET).view(np.int64)[0])


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    names = [c.split()[0] for c in _ANCHORS.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for run in texts(batch.column("text")):
                text, first, last, place, key, around = text_anchors(run.data, run.offsets, length)
                begin = run.offsets[text]
                columns = [ids[run.rows][text], *((x - begin).astype(np.int32) for x in (first, last, place)), key.view(np.int64), around.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return docs.select("doc_id", "text").mapInArrow(find, _ANCHORS)


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix by its first ``length`` bytes, by doubling; equal stretches get equal ranks.

    Suffixes shorter than that rank as if followed by zeros.
    """
    have = min(length, 7)
    rank = np.zeros(len(data), np.int64)
    for k in range(have):  # seven bytes and their end fit one number
        rank[: len(data) - k] += (data[k:].astype(np.int64) + 1) * 257 ** (have - 1 - k)
    _, rank = np.unique(rank, return_inverse=True)
    rank += 1
    while have < length:
        step = min(have, length - have)
        ahead = np.zeros(len(rank), np.int64)
        ahead[: len(rank) - step] = rank[step:]
        _, rank = np.unique(rank * (int(ahead.max()) + 1) + ahead, return_inverse=True)
        rank, have = rank + 1, have + step
    return rank


def repeated_starts(stretches: list[np.ndarray], length: int, keep_first: bool, holders: np.ndarray | None = None) -> list[np.ndarray]:
    """For byte strings in corpus order, the starts of their ``length``-byte stretches with an earlier (or any other) copy.

    ``holders`` has the smallest and largest id of the texts that hold each
    string; with it, only stretches that different texts hold are found.
    """
    at = np.concatenate(([0], np.cumsum([len(s) for s in stretches])))
    rank = suffix_order(np.concatenate(stretches), length)
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(at[:-1], at[1:])])
    order = starts[np.argsort(rank[starts], kind="stable")]
    shares = rank[order[1:]] == rank[order[:-1]]
    copied = np.concatenate(([False], shares))
    if holders is not None and len(order):
        group = np.flatnonzero(~copied)
        lowest, highest = np.repeat(holders, np.diff(at), axis=0)[order].T
        differ = np.minimum.reduceat(lowest, group) != np.maximum.reduceat(highest, group)
        copied = np.repeat(differ, np.diff(np.append(group, len(order))))
    elif not keep_first:
        copied[:-1] |= shares
    found = np.zeros(len(rank), bool)
    found[order[copied]] = True
    return [np.flatnonzero(found[a:b]).astype(np.int32) for a, b in zip(at[:-1], at[1:])]


def _surroundings(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes around anchors, one row for each row of ``places``, or several if rows of ``docs`` are repeated."""
    schema = "key long, around long, doc_id long, first int, anchor int, bytes binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("wanted")):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                for w in wanted.as_py():
                    part = data[w["first"] : w["last"] + length]
                    if len(part) and surroundings_hash(part, w["anchor"] - w["first"]) == w["around"]:
                        rows.append((w["key"], w["around"], doc_id, w["first"], w["anchor"], part.tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in schema.split(", ")])

    by_text = places.groupBy("doc_id").agg(F.collect_list(F.struct("key", "around", "first", "last", "anchor")).alias("wanted"))
    return docs.select("doc_id", "text").where(likely_in(places.select("doc_id"), "doc_id")).join(by_text, "doc_id").mapInArrow(read, schema)


def _sorted_in_tasks(around: DataFrame, length: int, keep_first: bool, across: bool) -> DataFrame:
    """Copied starts within surroundings, all surroundings of an anchor in one suffix array."""
    columns = ["key", "around", "bytes", *(("doc_id", "latest") if across else ())]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def flush(rows: list[tuple]) -> pa.RecordBatch:
            holders = np.array([r[3:] for r in rows], np.int64) if across else None
            found = repeated_starts([np.frombuffer(r[2], np.uint8) for r in rows], length, keep_first, holders) if rows else []
            settled = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array(found, pa.list_(pa.int32()))]
            return pa.RecordBatch.from_arrays(settled, ["key", "around", "copied"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in columns)):
                if held and row[:2] == held[-1][:2]:
                    continue
                if size > SORT_BYTES and row[0] != held[-1][0]:
                    yield flush(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        yield flush(held)

    return around.repartition("key").sortWithinPartitions("key", "doc_id", "first").select(columns).mapInArrow(settle, _COPIED)


def _settled_by_shuffle(around: DataFrame, length: int, keep_first: bool, across: bool) -> DataFrame:
    """The same for anchors with very many surroundings: equal stretches meet by their hash and are combined before they travel."""

    held = {"key": "long", "around": "long", "doc_id": "long", "first": "int", "anchor": "int", **({"latest": "long"} if across else {})}

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [RangeHasher(np.frombuffer(b, np.uint8)).windows(length).view(np.int64) for b in batch.column("bytes").to_pylist()]
            kept = [batch.column(c) for c in held]
            hashes.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([*kept, pa.array(hashes[:-1], pa.list_(pa.int64()))], [*held, "hashes"])

    each = (
        around.dropDuplicates(["key", "around"])
        .mapInArrow(stretches, ", ".join(f"{c} {t}" for c, t in held.items()) + ", hashes array<long>")
        .select(*held, F.posexplode("hashes").alias("start", "hash"))
        .withColumn("before", F.col("anchor") - F.col("first") - F.col("start"))
        .withColumn("place", F.struct("doc_id", (F.col("first") + F.col("start")).alias("at")))
    )
    same = ["key", "before", "hash"]
    if across:
        met = each.groupBy(*same).agg(F.min("doc_id").alias("low"), F.max("latest").alias("high")).where("low != high").select(same)
    else:
        met = each.groupBy(*same).agg(F.count("*").alias("copies"), F.min("place").alias("earliest")).where("copies > 1")
    copied = each.join(met, same)
    if keep_first and not across:
        copied = copied.where(F.col("place") != F.col("earliest"))
    return copied.groupBy("key", "around").agg(F.collect_list("start").alias("copied"))


def repeated_stretches(docs: DataFrame, length: int = 200, keep_first: bool = True, sorted_together: int = SORTED_TOGETHER, across: bool = False) -> DataFrame:
    """Where texts hold ``length``-byte strings that also start elsewhere in the corpus.

    One row per text with any: ``doc_id`` and ``found``, an array of ``first``,
    ``last`` and ``copied``. Strings starting from ``first`` to ``last`` are
    copies; if ``copied`` is set, only those that many bytes after ``first``.
    With ``keep_first`` the earliest occurrence, by ``doc_id`` and position, is
    not a copy. With ``across``, strings count only if texts with different
    ``doc_id`` hold them, and then at all their places.
    """
    latest = ["latest"] if across else []
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    workspace = Workspace(docs.sparkSession, "repeats")
    anchors = workspace.write(_anchors(docs, length), "anchors")
    earliest = F.min(F.struct("doc_id", "first", "last", "anchor")).alias("earliest")
    blocks = anchors.groupBy("key", "around").agg(F.count("*").alias("copies"), earliest, *(F.max("doc_id").alias(c) for c in latest))
    blocks = workspace.write(blocks, "blocks")
    keys = blocks.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("copies").alias("places")).where("places > 1")
    blocks = workspace.write(blocks.join(keys.drop("places"), "key"), "repeated")

    unsettled = blocks.where("kinds > 1").select("key", "around", "earliest.*", "kinds", *latest)
    around = workspace.write(_surroundings(docs, unsettled, length).join(unsettled.select("key", "around", "kinds", *latest), ["key", "around"]), "around")
    few, many = around.where(F.col("kinds") <= sorted_together), around.where(F.col("kinds") > sorted_together)
    settled = _sorted_in_tasks(few, length, keep_first, across)
    if not many.isEmpty():
        settled = settled.unionAll(_settled_by_shuffle(many, length, keep_first, across))
    settled = workspace.write(settled, "settled")

    known = blocks.select("key", "around", "copies", "earliest", *latest).join(settled, ["key", "around"], "left")
    placed = anchors.join(known, ["key", "around"])
    whole = F.col("earliest.doc_id") != F.col("latest") if across else F.col("copies") > 1
    if keep_first and not across:
        whole &= F.struct("doc_id", "first", "last", "anchor") != F.col("earliest")
    some = F.size(F.coalesce("copied", F.array().cast("array<int>"))) > 0
    found = F.struct("first", "last", F.when(~whole, F.col("copied")).alias("copied"))
    out = placed.where(whole | some).groupBy("doc_id").agg(F.collect_list(found).alias("found"))
    out = workspace.write(out, "found")
    workspace.remove("anchors", "blocks", "repeated", "around", "settled")
    return out


def covered(n: int, found: list[dict] | None, length: int) -> np.ndarray:
    """Mask of the bytes, out of ``n``, that the strings of one row of ``repeated_stretches`` cover."""
    change = np.zeros(n + 1, np.int64)
    for run in found or ():
        if run["copied"] is None:
            starts, ends = np.array([run["first"]]), np.array([run["last"] + length])
        else:
            starts = run["first"] + np.array(run["copied"], np.int64)
            ends = starts + length
        np.add.at(change, np.minimum(starts, n), 1)
        np.add.at(change, np.minimum(ends, n), -1)
    return np.cumsum(change[:-1]) > 0


def with_found(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the column ``found`` of ``repeated_stretches``, null where nothing repeats; only texts with repeats are shuffled."""
    likely = F.coalesce(likely_in(found.select("doc_id"), "doc_id"), F.lit(False))
    marked = rows.withColumn("likely", likely)
    untouched = marked.where(~F.col("likely")).drop("likely").withColumn("found", F.lit(None).cast(found.schema["found"].dataType))
    return untouched.unionByName(marked.where("likely").drop("likely").join(found, "doc_id", "left"))


def removal_report(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """What removing repeated strings does to every text.

    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_sha256`` of the bytes that stay. Null counts as empty; rows that
    share a ``doc_id`` are all cut at the places found in any of them.
    """
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("found")):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                gone = covered(len(data), found.as_py(), length)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            kinds = (pa.int64(),) * 4 + (pa.string(),)
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in schema.split(", ")])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return with_found(docs, repeated_stretches(docs, length, keep_first)).mapInArrow(cut, schema)


def without_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; all other columns stay.

    A character cut in two goes whole. Null texts stay null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = batch.column("row"), []
            for text, found in zip(rows.field("text"), batch.column("found")):
                text = text.as_py()
                if text and found.is_valid:
                    data = np.frombuffer(text.encode(), np.uint8)
                    text = data[~covered(len(data), found.as_py(), length)].tobytes().decode(errors="ignore")
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if f.name == "text" else rows.field(i) for i, f in enumerate(rows.type)]
            yield pa.RecordBatch.from_arrays(columns, docs_columns)

    docs_columns = docs.columns
    found = repeated_stretches(docs, length, keep_first)
    rows = with_found(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")), found)
    return rows.select("row", "found").mapInArrow(cut, docs.schema)
