"""Landing of table rows as a sequence of parquet files, in arrival order.

Replaying a stored table through a streaming job (to backfill a published
figure, or to check a streaming job against its batch twin) needs the rows
as files that arrive one after another. ``land_in_order`` splits a table into
``chunks`` equal-width ranges of an arrival-time column and writes one folder
per range, oldest first, under a landing folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import epoch_micros


def arrival_chunks(df: DataFrame, arrival: str, chunks: int) -> DataFrame:
    """``df`` with a ``chunk`` column 0..chunks-1 from equal-width ranges of ``arrival``."""
    bounds = df.agg(F.min(epoch_micros(F.col(arrival))).alias("lo"), F.max(epoch_micros(F.col(arrival))).alias("hi"))
    width = (F.col("hi") - F.col("lo") + 1) / F.lit(chunks)
    position = F.floor((epoch_micros(F.col(arrival)) - F.col("lo")) / width).cast("int")
    return df.crossJoin(F.broadcast(bounds)).withColumn("chunk", F.least(position, F.lit(chunks - 1))).drop("lo", "hi")


def land_in_order(df: DataFrame, arrival: str, landing: str, chunks: int, first: int = 0, last: int | None = None) -> None:
    """Write chunks ``first``..``last`` of ``df`` as ``landing/chunk-NNN``, oldest first.

    The chunk column is computed once and checkpointed by the caller's plan
    if needed; each chunk is one write, so files of a later chunk are never
    older than those of an earlier one.
    """
    staged = arrival_chunks(df, arrival, chunks)
    last = chunks - 1 if last is None else last
    for i in range(first, last + 1):
        staged.where(F.col("chunk") == i).drop("chunk").write.mode("errorifexists").parquet(
            os.path.join(landing, f"chunk-{i:03d}"))
