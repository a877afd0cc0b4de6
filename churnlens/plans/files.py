"""Jobs over whole contract files: load the good ones, and say why the others don't load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import cut_lineage, output_path
from churnlens.sources.files import content_of
from churnlens.sources.tables import read_contract_files
from churnlens.sources.uploads import TYPED_LINE_COLUMNS, type_contract_lines
from churnlens.sources.versions import publish

FILE_LINE_COLUMNS = ("file_id", *TYPED_LINE_COLUMNS[1:])


def file_outcomes(files: DataFrame) -> DataFrame:
    """Per file: whether it loads, the required columns it lacks, and how many lines it holds."""
    read = files.select("file_id", "file_name", "received_at", content_of(F.col("file_name"), F.col("content")).alias("file"))
    return read.select("file_id", "file_name", "received_at", "file.outcome", "file.missing_columns", F.size("file.lines").alias("lines"), F.col("file.lines").alias("cells"))


def typed_file_lines(read: DataFrame) -> DataFrame:
    """Typed contract lines of all loaded files, numbered from 1 within each."""
    lines = read.where("outcome = 'loaded'").select("file_id", "file_name", "received_at", F.posexplode("cells").alias("place", "cell"))
    lines = lines.select("file_id", "file_name", (F.col("place") + 1).alias("line_no"), "received_at", "cell.*")
    return type_contract_lines(lines).select(*FILE_LINE_COLUMNS)


def rejected_files(read: DataFrame) -> DataFrame:
    """Files that gave no lines, each with a reason that names it."""
    reason = F.when(F.col("outcome") == "unreadable", "unreadable").otherwise(F.concat(F.lit("missing required column(s) "), F.array_join("missing_columns", ", ")))
    return read.where("outcome != 'loaded'").select("file_id", "file_name", "received_at", F.concat_ws(": ", "file_name", reason).alias("reason"))


def load_files(files: DataFrame, target: str) -> DataFrame:
    """Publish the typed lines of ``files`` as table ``contracts`` and the files left out as ``rejected_files``.

    ``files`` has ``file_id``, ``file_name``, ``received_at`` and ``content``, as
    ``churnlens.sources.files.files_in`` gives them for a folder. Both tables
    replace the previous ones below ``target`` in one step.
    """
    read = cut_lineage(file_outcomes(files))  # both tables come from one reading
    return publish(files.sparkSession, target, {"contracts": typed_file_lines(read), "rejected_files": rejected_files(read)})["contracts"]


def contract_file_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load every delivered contract file into the typed contract table; broken files are listed, not fatal."""
    return load_files(read_contract_files(spark, tables_dir), target or output_path(spark, "contract_files", tables_dir))


def contract_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every delivered contract file, whether it loads and, if not, why."""
    lines = F.when(F.col("outcome") != "unreadable", F.col("lines").cast("bigint"))
    return file_outcomes(read_contract_files(spark, tables_dir)).withColumn("lines", lines).drop("cells")
