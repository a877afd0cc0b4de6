"""Near-duplicate vectors by cosine, found through cells of the E8 lattice.

Every table projects the normalised vectors onto eight random directions and
rounds to the nearest point of the E8 lattice, the densest packing in eight
dimensions. A vector is filed under its own point and under the neighbouring
points that a small push in each direction reaches. Vectors that share a cell
in any table are compared exactly.

The result is exact about cosines and misses few links: two vectors at a cosine
of 0.95 share a cell of at least one of the tables 97 times in 100, closer
ones more often, and groups are joined through any of their links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.hashing import mix
from churnlens.llm.staging import Workspace

TABLES = 6
#: Spread of the projected vectors in units of the lattice, and the push towards neighbouring cells.
SCALE, PUSH = 1.0, 0.6
#: Vectors of one group compared at once; larger groups are compared block by block.
BLOCK = 2048


def nearest_d8(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: round, then move the worst coordinate if the sum is odd."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(1).astype(np.int64) & 1)
    error = (x - point)[odd]
    worst = np.abs(error).argmax(1)
    point[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest points of the E8 lattice: the even points and the same shifted by one half."""
    whole, half = nearest_d8(x), nearest_d8(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def cells(vectors: np.ndarray) -> np.ndarray:
    """Cell numbers of normalised vectors: for each table the vector's own cell, then its neighbours.

    Vectors of different lengths never share a cell number.
    """
    out = []
    for t in range(TABLES):
        projected = vectors @ np.random.default_rng([t, vectors.shape[1]]).normal(0, SCALE, (vectors.shape[1], 8))
        for push in [np.zeros(8), *(PUSH * np.eye(8)), *(-PUSH * np.eye(8))]:
            point = (2 * nearest_e8(projected + push)).astype(np.int64).view(np.uint64)
            code = np.full(len(vectors), vectors.shape[1] * TABLES + t + 1, np.uint64)
            for k in range(8):
                code = mix(code + point[:, k])
            out.append(code.view(np.int64))
    return np.stack(out, 1)


def _filed(vectors: DataFrame) -> DataFrame:
    """``cell``, ``id`` and ``own`` for every cell that a vector is filed under."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column("id").to_numpy(), batch.column("vector")
            sizes = np.diff(column.offsets.to_numpy())
            values = column.flatten().to_numpy(zero_copy_only=False)
            starts = np.concatenate(([0], np.cumsum(sizes)))[:-1]
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                unit = normalised(values[starts[rows][:, None] + np.arange(size)])
                codes = cells(unit)
                own = np.zeros(codes.shape, bool)
                own[:, :: codes.shape[1] // TABLES] = True
                repeated = np.repeat(ids[rows], codes.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(codes.ravel()), pa.array(repeated), pa.array(own.ravel())], ["cell", "id", "own"])

    return vectors.select("id", "vector").mapInArrow(file, "cell long, id long, own boolean").groupBy("cell", "id").agg(F.max("own").alias("own"))


def normalised(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; the largest component is divided out first, so that no square leaves the range of doubles."""
    vectors = vectors.astype(float)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def compare_groups(members: DataFrame, least: float, report: Callable, schema: str) -> DataFrame:
    """Compare the vectors of each group (``key``, ``id``, ``vector``, ``copies``) and report on each block of comparisons.

    Large groups are cut into blocks, and every two blocks meet in a task of
    their own. ``report(ids, copies, linked)`` gets the matrix of links among
    the vectors that met and returns the columns of ``schema``.
    """
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = members.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "copies", "vector")
    names = [c.split()[0] for c in schema.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        out: list[list] = [[] for _ in names]

        def settle() -> None:
            if len(held) < 2:
                return
            _, same, block, ids, copies, vectors = zip(*held)
            unit, block = normalised(np.array(vectors)), np.array(block)
            linked = unit @ unit.T >= least
            np.fill_diagonal(linked, False)
            if not same[0]:
                linked &= block[:, None] != block
            for column, values in zip(out, report(np.array(ids), np.array(copies), linked)):
                column.extend(values)

        for batch in batches:
            columns = {c: batch.column(c).to_pylist() for c in ("key", "low", "high", "block", "id", "copies")}
            vectors = batch.column("vector")
            for row, (key, low, high, block, one, copies) in enumerate(zip(*columns.values())):
                if held and held[-1][0] != (key, low, high):
                    settle()
                    held = []
                held.append(((key, low, high), low == high, block, one, copies, vectors[row].values.to_numpy(zero_copy_only=False)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names)
            out = [[] for _ in names]
        settle()
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names)

    return met.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(compare, schema)


def spanning_links(ids: np.ndarray, copies: np.ndarray, linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Enough links to keep together what ``linked`` joins, one fewer than vectors at most."""
    a, b = [], []
    left = linked.any(1)
    while left.any():
        queue = [int(left.argmax())]
        left[queue[0]] = False
        while queue:
            one = queue.pop()
            new = np.flatnonzero(linked[one] & left)
            left[new] = False
            a += [int(ids[one])] * len(new)
            b += ids[new].tolist()
            queue += new.tolist()
    return a, b


def count_links(ids: np.ndarray, copies: np.ndarray, linked: np.ndarray) -> tuple[list[int], list[int]]:
    return ids.tolist(), (linked @ copies).tolist()


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Groups of vectors joined by cosines of at least ``least``, from the columns ``vec_id`` and ``embedding``.

    One row per input row: ``vec_id``, ``n_links`` (other vectors of its group
    at least that close), ``component_id`` (the smallest ``vec_id`` of the
    group) and ``kept`` (whether that is the row's own). Vectors that are null,
    empty, zero or hold null or non-finite values link with nothing. Equal
    vectors are compared once; vectors of different lengths never link.
    """
    workspace = Workspace(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("vector", lambda x: x != 0))
    grouped = usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = workspace.write(grouped, "distinct")

    filed = workspace.write(_filed(distinct), "filed")
    shared = filed.groupBy("cell").agg(F.count("*").alias("n"), F.max("own").alias("own")).where("n > 1 and own").select("cell")
    members = filed.join(shared, "cell").select(F.col("cell").alias("key"), "id").join(distinct, "id")
    links = workspace.write(compare_groups(members, least, spanning_links, "a long, b long").distinct(), "links")
    groups = workspace.write(connected_components(links), "groups")

    together = distinct.join(groups, "id").withColumnRenamed("component_id", "key")
    counts = compare_groups(together, least, count_links, "id long, others long").groupBy("id").agg(F.sum("others").alias("others"))
    found = distinct.join(groups, "id", "left").join(counts, "id", "left")
    found = found.select("vector", F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = usable.join(found, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    out = placed.unionAll(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    out = workspace.write(out.withColumn("kept", F.col("vec_id") == F.col("component_id")), "out")
    workspace.remove("distinct", "filed", "links", "groups")
    return out
