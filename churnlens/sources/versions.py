"""Published tables: complete versions that readers switch to in one step.

``publish`` writes any number of tables into a new folder and only then adds a
line to the folder's list of versions. Readers take the newest line, so they see
either all tables of the previous version or all of the new one, and a run that
breaks off changes nothing for them. The list lies beside the tables, where
later sessions find it. Older versions stay until someone deletes their folders.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

VERSIONS_SCHEMA = "number bigint, folder string"


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the newest complete version below ``root``; None before the first."""
    try:
        versions = spark.read.schema(VERSIONS_SCHEMA).parquet(os.path.join(root, "versions"))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = versions.orderBy("number", "folder", ascending=False).first()
    return newest and (newest["number"], os.path.join(root, newest["folder"]))


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write ``tables`` as the next version below ``root`` and return them as read from there.

    A table may be computed from the version it replaces.
    """
    number = (latest_version(spark, root) or (0, ""))[0] + 1
    folder = f"{number:08d}-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(os.path.join(root, folder, name))
    spark.createDataFrame([(number, folder)], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "versions"))
    return {name: spark.read.schema(df.schema).parquet(os.path.join(root, folder, name)) for name, df in tables.items()}


def published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Table ``name`` of the newest version below ``root``; None before the first."""
    version = latest_version(spark, root)
    return version and spark.read.parquet(os.path.join(version[1], name))
