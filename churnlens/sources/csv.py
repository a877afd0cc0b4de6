"""Reader for folders of uploaded comma-separated contract files.

Files are UTF-8 with a header line; quoted cells may hold commas and
doubled quotes. Every cell is read as text (no inference, so ``007`` stays
``007``) and then typed by the same expressions as stored upload lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.sources.uploads import TYPED_LINE_COLUMNS, normalize_columns, require_columns, type_contract_lines


def read_upload_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of the CSV files under ``path``, all cells text, with file name and arrival time.

    The header of the first file fixes the columns; every other file's header
    is checked against it (Spark's header check), so a file with other or
    reordered columns fails with its path instead of shifting cells.
    """
    options = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true"}
    first = spark.read.options(**options).option("inferSchema", "false").csv(path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in first.columns])
    lines = (
        spark.read.options(**options).option("enforceSchema", "false").schema(schema).csv(path)
        .select("*", F.col("_metadata.file_path").alias("file_name"),
                F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"))
    )
    return lines


def read_contract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed contract lines from the CSV uploads under ``path``.

    Headers are lower-cased and trimmed and must include the required
    contract columns (the error names ``path`` and the missing columns).
    ``line_id`` is unique per line; ``line_no`` is not known for CSV input.
    """
    raw = normalize_columns(read_upload_csv(spark, path))
    require_columns(raw, path)
    typed = type_contract_lines(
        raw.withColumn("line_id", F.monotonically_increasing_id()).withColumn("line_no", F.lit(None).cast("int"))
    )
    return typed.select(*TYPED_LINE_COLUMNS)
