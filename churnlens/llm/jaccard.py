"""Exact near-duplicate groups by the Jaccard similarity of word-shingle sets.

Two sets that overlap enough must share a shingle among the first few of each,
in any fixed order of shingles; with the prefixes one longer, they share two.
Shingles fall into hashed classes whose document counts are taken over the
whole corpus. Rare classes come first in the order and are indexed one shingle
at a time. Shingles of frequent classes, which would bring together whole
families of texts, are indexed in pairs. Long texts, whose prefixes would give
too many pairs, index frequent shingles singly, and texts near that size do
both, so no link is missed.

Candidates must also agree in a 256-bit parity map: every shingle flips one
bit, so two maps differ in at most as many bits as the sets do in shingles. The
check never drops a link, and it spares texts that merely share a passage the
comparison of their whole sets.

Only groups are wanted, so an index entry shared by many sets is not expanded
into all its pairs: every set is first compared with one of them, and a second
comparison covers just the sets that are then still apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.hashing import NOT_SPACE, mix, shingles, texts, words
from churnlens.llm.staging import Workspace, likely_in

CLASS_BITS = 22
SLICES = 64
#: Prefix length up to which frequent shingles are indexed in pairs.
PAIRED = 24
_SETS = pa.schema([("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64())), ("map", pa.binary())])
BITS = ("bits0", "bits1", "bits2", "bits3")
_NUMBERS = ("doc_id", "n", "key1", "key2", *BITS)
_INDEX = pa.schema([*((c, pa.int64()) for c in _NUMBERS), ("entries", pa.list_(pa.int64()))])


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text of a batch."""
    for run in texts(batch.column("text")):
        hashes, at = shingles(words(run, NOT_SPACE), size)
        for i in range(len(run)):
            found = np.sort(hashes[at[i] : at[i + 1]])
            if len(found) > 1:
                found = found[np.concatenate(([True], found[1:] != found[:-1]))]
            yield run.rows.start + i, found


def class_levels(docs: DataFrame, size: int) -> np.ndarray:
    """Frequency level of each hashed class of shingles: 0 if rare, else the bit length of its number of documents.

    A class is frequent when its count stands out from the mean of all classes
    by more than chance, so the split adapts to any corpus size.
    """
    width = (1 << CLASS_BITS) // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CLASS_BITS, np.int64)
        for batch in batches:
            found = [s for _, s in shingle_sets(batch, size)]
            if found:
                total += np.bincount((np.concatenate(found) >> np.uint64(64 - CLASS_BITS)).astype(np.int64), minlength=len(total))
        parts = [zlib.compress(total[i * width : (i + 1) * width].tobytes(), 1) for i in range(SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                sums[k] = sums.get(k, 0) + np.frombuffer(zlib.decompress(counts.as_buffer()), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([zlib.compress(s.tobytes(), 1) for s in sums.values()], pa.binary())], ["slice", "counts"])

    parts = docs.select("text").mapInArrow(count, "slice int, counts binary")
    rows = parts.repartition(SLICES // 4, "slice").mapInArrow(add, "slice int, counts binary").collect()  # 32 MB at most, for any corpus
    total = np.zeros(1 << CLASS_BITS, np.int64)
    for row in rows:
        total[row["slice"] * width : (row["slice"] + 1) * width] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    common = total > total.mean() + 6 * np.sqrt(total.mean()) + 8
    return np.where(common, np.ceil(np.log2(total + 1)), 0).astype(np.uint8)


def index_entries(found: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set; two sets similar enough always have one in common."""
    n = len(found)
    least = lambda size: (percent * size + 99) // 100  # shared shingles that any link needs
    level = levels[found >> np.uint64(64 - CLASS_BITS)]
    order = np.argsort(level, kind="stable")[: n - least(n) + 2]
    first, level = found[order], level[order]
    one = n - least(n) + 1
    out = [first[:one][level[:one] == 0]]
    if (common := first[level > 0]).size:
        longest = PAIRED * 100 // (100 - percent) if percent < 100 else 1 << 40
        paired = least(n) >= 2 and n <= longest
        if paired and len(common) > 1:
            i, j = np.triu_indices(len(common), 1)
            out.append(mix(common[i] + mix(common[j])))
        if not paired or 100 * n > percent * longest or least(percent * n // 100) < 2:
            out.append(mix(first[:one][level[:one] > 0]))
    return np.concatenate(out)


def parity_map(found: np.ndarray) -> np.ndarray:
    """Four words whose bits tell whether an odd number of the set's shingles hash to them."""
    odd = np.bincount((found & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _index(docs: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, entries = np.zeros((batch.num_rows, len(_NUMBERS) - 1), np.int64), [np.zeros(0, np.int64)] * batch.num_rows
            for row, found in shingle_sets(batch, size):
                if len(found):
                    keys = np.array([found.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(found))]).view(np.int64)
                    numbers[row] = [len(found), *keys, *parity_map(found)]
                    entries[row] = index_entries(found, levels, percent).view(np.int64)
            columns = [batch.column("doc_id"), *(pa.array(c) for c in numbers.T.copy()), pa.array(entries, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, schema=_INDEX)

    schema = ", ".join([*(f"{c} long" for c in _NUMBERS), "entries array<long>"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, schema)


def fold(odd: np.ndarray, size: int) -> np.ndarray:
    """A parity map of ``size`` bytes from a larger one."""
    return np.bitwise_xor.reduce(odd.reshape(-1, size), axis=0)


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int, workspace: Workspace) -> DataFrame:
    """The pairs ``a``, ``b`` of documents whose sets are similar enough, counted exactly.

    Parity maps of a bit for each shingle settle most pairs first, so only
    sets that are close to a link travel whole.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, maps = [], []
            for _, s in shingle_sets(batch, size):
                bits = 1 << max(8, len(s).bit_length())
                odd = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                maps.append(np.packbits(odd.astype(bool)).tobytes())
                found.append(s.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64())), pa.array(maps, pa.binary())], schema=_SETS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros(batch.num_rows, bool)
            n = batch.column("n").to_numpy()
            for row, maps in enumerate(zip(batch.column("map_a"), batch.column("map_b"))):
                one, other = (np.frombuffer(m.as_buffer(), np.uint8) for m in maps)
                least = min(len(one), len(other))
                differ = int(np.bitwise_count(fold(one, least) ^ fold(other, least)).sum())
                near[row] = differ * (100 + percent) <= n[row] * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    likely = docs.select(F.col("doc_id").cast("long"), "text").where(likely_in(wanted, "doc_id"))
    texts = workspace.write(likely, "texts").join(wanted, "doc_id")  # on its own, so that tasks hold one Python process at a time
    sets = workspace.write(texts.mapInArrow(collect, "doc_id long, shingles array<long>, map binary"), "sets")

    def of(*columns: str) -> tuple[DataFrame, DataFrame]:
        return tuple(sets.select(F.col("doc_id").alias(side), *(F.expr(c).alias(f"{c[:3]}_{side}") for c in columns)) for side in "ab")

    one, other = of("map", "size(shingles)")
    mapped = pairs.join(one, "a").join(other, "b").select("a", "b", "map_a", "map_b", (F.col("siz_a") + F.col("siz_b")).cast("long").alias("n"))
    workspace.remove("texts")
    close = workspace.write(mapped.mapInArrow(compare, "a long, b long"), "close")
    one, other = of("shingles")
    out = (
        close.join(one, "a")
        .join(other, "b")
        .withColumn("shared", F.size(F.array_intersect("shi_a", "shi_b")))
        .where(F.col("shared") * 100 >= percent * (F.size("shi_a") + F.size("shi_b") - F.col("shared")))
        .select("a", "b")
        .distinct()
    )
    return out


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parity maps of two sets, the structs ``a`` and ``b``, leave a link possible."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in BITS[1:]), F.bit_count(F.col(f"{a}.{BITS[0]}").bitwiseXOR(F.col(f"{b}.{BITS[0]}"))))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (differ * (100 + percent) <= (n + m) * (100 - percent))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents joined by links of at least ``percent`` hundredths Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` (the size of the set of ``size``-word
    shingles) and ``component_id`` (the smallest ``doc_id`` reachable by links,
    itself included) for every row of ``docs``. A text with fewer words counts
    as one shingle; null texts and texts without words link with nothing.
    """
    workspace = Workspace(docs.sparkSession, "near_duplicates")
    indexed = workspace.write(_index(docs, size, percent, class_levels(docs, size)), "indexed")
    same = ["n", "key1", "key2"]
    first = F.min_by(F.struct("entries", *BITS), "doc_id").alias("first")
    classes = workspace.write(indexed.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), first).select(*same, "id", "first.*"), "classes")
    entries = classes.select("id", F.explode(F.array_distinct("entries")).alias("entry"))
    shared = entries.groupBy("entry").agg(F.count("*").alias("sets"), F.min("id").alias("pivot")).where("sets > 1")
    described = classes.select("id", F.struct("id", "n", *BITS).alias("one"))
    members = workspace.write(entries.join(shared.select("entry", "pivot"), "entry").join(described, "id").drop("id"), "members")

    pivots = members.where("one.id = pivot").select("entry", F.col("one").alias("other"))
    with_pivot = members.join(pivots, "entry").where((F.col("one.id") != F.col("pivot")) & _may_link("one", "other", percent))
    near = workspace.write(with_pivot.select(F.col("pivot").alias("a"), F.col("one.id").alias("b")).distinct(), "near")
    links = workspace.write(_linked(near, docs, size, percent, workspace), "links")
    workspace.remove("sets", "close", "near")

    apart = _still_apart(members, connected_components(links), percent)
    apart = workspace.write(apart, "apart")
    workspace.remove("members")
    more = workspace.write(_linked(apart, docs, size, percent, workspace), "more")
    found = connected_components(links.unionAll(more))
    reached = classes.select(*same, "id").join(found, "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id"))
    out = indexed.select("doc_id", *same).join(reached, same, "left")
    out = workspace.write(out.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")), "out")
    workspace.remove("indexed", "classes", "links", "apart", "more", "sets", "close")
    return out


def _still_apart(members: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs that share an index entry but no component yet, without those already compared with their entry's pivot."""
    placed = members.join(found, F.col("one.id") == F.col("id"), "left").withColumn("group", F.coalesce("component_id", "one.id"))
    mixed = (
        placed.groupBy("entry")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min_by("group", "one.id").alias("main"))
        .where("low != high")
        .select("entry", "main")
    )
    rest = placed.where("one.id != pivot").select("entry", "one", "group").join(mixed, "entry")
    left = rest.where("group != main").drop("main")
    right = rest.select("entry", F.col("one").alias("other"), F.col("group").alias("group_b"), "main")
    once = (F.col("group_b") == F.col("main")) | (F.col("one.id") < F.col("other.id"))
    pairs = left.join(right, (left["entry"] == right["entry"]) & (F.col("group") != F.col("group_b")) & once & _may_link("one", "other", percent))
    return pairs.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")).distinct()
