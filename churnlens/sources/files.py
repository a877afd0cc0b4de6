"""Contract files read one by one, whatever the case, spacing and order of their headers.

Each file stands in one row with its name and its bytes, so that a broken file
or one without a required column is reported while all others load. A name
ending in ``.csv`` means comma-separated UTF-8 text, any other name a workbook.
"""

from __future__ import annotations

import csv
import io
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.uploads import HEADER_NAMES, REQUIRED_HEADERS
from churnlens.sources.workbooks import decode_workbook

#: What a file turned out to be: why it gives no lines, or its lines as text cells.
CONTENT_SCHEMA = f"outcome string, missing_columns array<string>, lines array<struct<{', '.join(f'{h}: string' for h in HEADER_NAMES)}>>"


def text_grid(content: bytes) -> list[list[str]]:
    """Cells of a comma-separated text, without its empty lines."""
    csv.field_size_limit(sys.maxsize)
    rows = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return [row for row in rows if len(row) > 1 or "".join(row).strip()]


def workbook_grid(content: bytes) -> list[list[str | None]]:
    """Cells of a workbook's first sheet, without its empty lines."""
    return [row for row in decode_workbook(content) if any(cell not in (None, "") for cell in row)]


def file_content(name: str, content: bytes) -> tuple:
    """``CONTENT_SCHEMA`` of one file; whatever goes wrong in decoding makes it unreadable."""
    try:
        grid = text_grid(content) if name.endswith(".csv") else workbook_grid(content)
    except Exception:
        return "unreadable", None, None
    if not grid:
        return "unreadable", None, None
    header = [(cell or "").strip().lower() for cell in grid[0]]
    missing = [h for h in REQUIRED_HEADERS if h not in header]
    places = [header.index(h) if h in header else len(header) for h in HEADER_NAMES]
    lines = [tuple(row[i] if i < min(len(row), len(header)) else None for i in places) for row in grid[1:]]
    return "missing_columns" if missing else "loaded", missing, lines


def content_of(name: Column, content: Column) -> Column:
    """The file's ``CONTENT_SCHEMA``. Spark hands files over in small batches, so few are in memory at once."""
    return F.udf(file_content, CONTENT_SCHEMA, useArrow=False)(name, content)


def files_in(spark: SparkSession, folder: str) -> DataFrame:
    """All files below ``folder`` as rows: ``file_id`` (from name and time), ``file_name``, ``received_at`` and ``content``.

    Spark's reader passes over files without a single byte.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    name, time = F.element_at(F.split("path", "/"), -1), F.col("modificationTime").cast("timestamp_ntz")
    return found.select(F.xxhash64(name, time).alias("file_id"), name.alias("file_name"), time.alias("received_at"), "content")
