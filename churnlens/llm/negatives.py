"""Hard negatives for contrastive training, found with rotated one-bit codes.

An anchor's positives are the rows of its own label with the largest inner
products. A hard negative of a positive is a row of another label whose inner
product lies in a stated share of the positive's: close enough to teach, not so
close that it is probably a match with a wrong label.

Every vector is stored with a code: the signs of its components after a random
rotation into four times as many dimensions, and how much of the vector lies
along the direction that the code stands for. Popcounts of the code with the
bit planes of a rotated anchor then give the inner product along that direction,
and the Cauchy-Schwarz inequality bounds what the rest can add. These bounds
always hold, so a row is left out only if it cannot be among the best; all
others are scored exactly, in whole numbers.

Anchors and rows meet in a grid of blocks of bounded size, so no task's memory
depends on the number of rows, anchors or labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.staging import Workspace

#: Bits of a code for each component of its vector, and bit planes of an anchor.
BITS, PLANES = 4, 8
#: Vector components in a block of rows, and anchors that a block meets at once.
BLOCK_VALUES, BLOCK_ANCHORS = 1 << 19, 1024
#: Scaled components from this size on have no exact 64-bit scores.
TOO_LARGE = 1 << 26

CODED = "id long, label long, size int, vector binary, code binary, direction double, along double, rest double"


@lru_cache(4)
def rotation(size: int) -> np.ndarray:
    """A matrix with orthonormal columns that turns vectors of ``size`` components into whole words of bits."""
    bits = -(-BITS * size // 64) * 64
    return np.linalg.qr(np.random.default_rng(size).normal(size=(bits, size)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def coded(rows: DataFrame) -> DataFrame:
    """Rows (``id``, ``label``, whole-number ``vector``) with their codes and what the codes leave open."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, column = batch.column("id"), batch.column("label"), batch.column("vector")
            values = column.flatten().to_numpy(zero_copy_only=False)
            starts = column.offsets.to_numpy() - column.offsets[0].as_py()
            for size in np.unique(np.diff(starts)):
                own = np.flatnonzero(np.diff(starts) == size)
                vectors = values[starts[own][:, None] + np.arange(size)]
                turned = vectors @ rotation(size).T
                signs = turned >= 0
                stands_for = (2.0 * signs - 1) @ rotation(size)
                direction = np.linalg.norm(stands_for, axis=1)
                along = (vectors * stands_for).sum(1) / direction
                rest = np.sqrt(np.maximum((vectors * vectors).sum(1) - along**2, 0))
                binary = lambda rows: pa.array([r.tobytes() for r in rows], pa.binary())
                columns = [ids.take(own), labels.take(own), pa.array(np.full(len(own), size), pa.int32()), binary(vectors.astype("<i4")), binary(packed(signs))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(x, pa.float64()) for x in (direction, along, rest)], [c.split()[0] for c in CODED.split(", ")])

    return rows.mapInArrow(encode, CODED)


class Block:
    """Coded rows that anchors are compared with."""

    def __init__(self, table: pa.Table, size: int):
        read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(len(table), -1)
        self.ids, self.labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        self.vectors, self.code = read("vector", "<i4"), read("code", np.uint64)
        self.direction, self.along, self.rest = (table.column(c).to_numpy() for c in ("direction", "along", "rest"))
        self.ones = np.bitwise_count(self.code).sum(1, dtype=np.int64)
        largest = max(abs(int(self.vectors.max(initial=0))), abs(int(self.vectors.min(initial=0))))
        #: Sums of products stay exact in doubles, which multiply faster, unless components are huge.
        self.exact = np.float64 if size * largest * TOO_LARGE < 1 << 53 else np.int64
        self.vectors = self.vectors.astype(self.exact)

    def bounds(self, anchor: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product that the codes of ``rows`` allow with ``anchor``."""
        turned = rotation(len(anchor)) @ anchor
        low, step = turned.min(), float(np.ptp(turned)) / ((1 << PLANES) - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.int64)
        planes = packed((levels >> np.arange(PLANES)[:, None] & 1).astype(bool))
        code, ones = self.code[rows], self.ones[rows]
        shared = np.zeros(len(rows), np.int64)
        for k, plane in enumerate(planes):
            shared += np.bitwise_count(code & plane).sum(1, dtype=np.int64) << k
        signed = low * (2 * ones - len(turned)) + step * (2 * shared - levels.sum())
        error = np.abs(turned - low - step * levels).sum() / self.direction[rows]
        found = signed / self.direction[rows]
        across = np.sqrt(np.maximum(anchor @ anchor - np.maximum(np.abs(found) - error, 0) ** 2, 0))
        along = self.along[rows]
        open_part = along * error + self.rest[rows] * across
        open_part += 1e-9 * (np.abs(along * found) + open_part) + 1e-3
        return along * found - open_part, along * found + open_part

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return (self.vectors[rows] @ anchor.astype(self.exact)).astype(np.int64)


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, the smaller id first among equals."""
    return np.lexsort((ids, -scores))[:count]


def least_of_best(low: np.ndarray, count: int) -> float:
    """A score that the best ``count`` rows reach at least, if ``low`` bounds each from below."""
    return np.partition(low, -count)[-count] if len(low) >= count else -np.inf


def same_label(block: Block, anchor: dict, count: int, **_) -> Iterator[tuple]:
    """The anchor's best rows of its own label."""
    rows = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["id"]))
    low, high = block.bounds(anchor["vector"].astype(float), rows)
    rows = rows[high >= least_of_best(low, count)]
    scores = block.scores(anchor["vector"], rows)
    for k in best(block.ids[rows], scores, count):
        yield anchor["id"], int(block.ids[rows[k]]), int(scores[k])


def other_labels(block: Block, anchor: dict, negatives: int, percent: tuple[int, int], **_) -> Iterator[tuple]:
    """For each positive of the anchor, the best rows of other labels in its range of scores."""
    ranges = [(p["id"], p["score"], -(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in anchor["positives"]]
    rows = np.flatnonzero(block.labels != anchor["label"])
    low, high = block.bounds(anchor["vector"].astype(float), rows)
    wanted = []
    for _, _, least, most in ranges:
        enough = max(least, least_of_best(low[(low >= least) & (high <= most)], negatives))
        wanted.append((high >= enough) & (low <= most))
    keep = np.flatnonzero(np.any(wanted, axis=0)) if wanted else np.zeros(0, int)
    scores, ids = block.scores(anchor["vector"], rows[keep]), block.ids[rows[keep]]
    for positive, score, least, most in ranges:
        inside = np.flatnonzero((scores >= least) & (scores <= most))
        for k in inside[best(ids[inside], scores[inside], negatives)]:
            yield anchor["id"], positive, score, int(ids[k]), int(scores[k])


def meet(rows: DataFrame, anchors: DataFrame, blocks: int, chunks: int, find: Callable, schema: str, **options) -> DataFrame:
    """Apply ``find`` to every anchor and every block of rows of its vector length."""
    names = [c.split()[0] for c in schema.split(", ")]
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.withColumn("block", part(blocks)).withColumn("chunk", every(chunks)).groupBy("size", "block", "chunk")
    right = anchors.withColumn("chunk", part(chunks)).withColumn("block", every(blocks)).groupBy("size", "block", "chunk")

    def compare(key: tuple, held: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(held) and len(asked):
            block = Block(held, key[0].as_py())
            for anchor in asked.to_pylist():
                anchor["vector"] = np.frombuffer(anchor["vector"], "<i4").astype(np.int64)
                out += find(block, anchor, **options)
        columns = zip(*out) if out else [[]] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    return left.cogroup(right).applyInArrow(compare, schema)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its best ``positives``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` says
    which rows are anchors. Components are scaled and rounded down, and rows are
    scored by the inner product of these whole numbers; of equal scores the
    smaller ``vec_id`` comes first. A negative's score lies between the two
    ``percent`` of its positive's, so a positive with a negative score has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without id, label or vector,
    with a null or non-finite component or one beyond 64-bit scores take no
    part. Vectors of different lengths are not compared. Of repeated rows one
    counts, and of different rows under one ``vec_id`` the one that sorts first.
    """
    workspace = Workspace(vectors.sparkSession, "negatives")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < TOO_LARGE - 1)) & (F.size("embedding") > 0)
    rows = vectors.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")).alias("row"), anchors.alias("asks"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row"), F.max("asks").alias("asks"))
    stored = workspace.write(coded(rows.select("id", "row.label", "row.vector")), "coded")
    asking = workspace.write(stored.join(rows.where("asks").select("id"), "id", "left_semi").select("id", "label", "size", "vector"), "anchors")

    count, components = stored.agg(F.count("*"), F.coalesce(F.sum(F.col("size").cast("long")), F.lit(0))).first()
    blocks = max(1, -(-components // BLOCK_VALUES))
    chunks = max(1, -(-asking.count() // BLOCK_ANCHORS))
    grid = {"rows": stored, "blocks": blocks, "chunks": chunks}

    near = meet(anchors=asking, find=same_label, schema="anchor_id long, id long, score long", count=positives, **grid)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asking = workspace.write(asking.join(near.withColumnRenamed("anchor_id", "id"), "id"), "positives")

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = meet(anchors=asking, find=other_labels, schema=schema, negatives=negatives, percent=percent, **grid)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
