"""Intermediate tables on the cluster's shared storage.

An operator that needs a result more than once writes it as Parquet below the
session's checkpoint folder and reads it back: the table survives the loss of
executors, and later jobs start from files instead of repeating the work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import scratch_path


class Workspace:
    """Tables that one operator call writes for itself."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self.spark._jvm.System.gc()  # Spark deletes the shuffle files of finished jobs once the driver has collected their plans
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables written by this object once nothing reads them any more."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(conf).delete(path, True)


def likely_in(ids: DataFrame, column: str, bits: int = 24) -> Column:
    """Whether ``column`` may hold one of the numbers in the first column of ``ids``; never false for one that does.

    A bitmap of hashed ids, 2 MB whatever their number, lets a join drop most
    rows that have no partner before they are shuffled. With very many ids it
    drops fewer rows, and the join stays right.
    """
    place = lambda c: F.shiftrightunsigned(F.xxhash64(c), 64 - bits)
    found = ids.select(place(F.col(ids.columns[0]).cast("long")).alias("place"))
    words = found.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("mask")).toPandas()
    masks = np.zeros(1 << (bits - 6), np.int64)
    masks[words["word"].to_numpy(np.int64)] = words["mask"]
    shared = ids.sparkSession.sparkContext.broadcast(masks)

    @F.pandas_udf("boolean")
    def held(places: pd.Series) -> pd.Series:
        places = places.to_numpy(np.int64)
        return pd.Series((shared.value[places >> 6] >> (places & 63)) & 1 == 1)

    return held(place(F.col(column).cast("long")))
