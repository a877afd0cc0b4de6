"""Readers for the stored tables the jobs start from.

Each table is a parquet dataset named after the table inside a tables
folder. Readers declare the columns they rely on and compare them with the
file's own, so a wrong file fails at plan time with its name and the missing
column. Headers may differ in case and surrounding spaces. Readers leave projection and filters to Catalyst: a job that
reads two columns scans two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUBSCRIPTIONS_SCHEMA = (
    "row_id bigint, customer_id bigint, customer_code string, customer_name string, product string, "
    "unit_price double, devices bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, loaded_at timestamp_ntz"
)
UPLOADS_SCHEMA = (
    "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, cliente_id string, "
    "codigo_cliente string, nombre string, producto string, precio_unitario string, dispositivos string, "
    "fecha_inicio string, fecha_fin string, ultima_fecha_pago string"
)
MODELS_SCHEMA = (
    "model_id string, feature string, position int, mean double, scale double, coefficient double, "
    "intercept double, trained_on date"
)
REQUESTS_SCHEMA = (
    "request_id bigint, as_of date, year int, month int, validity string, customer_name string, "
    "customer_code string, risk_levels array<string>"
)
FILES_SCHEMA = "file_id bigint, file_name string, received_at timestamp_ntz, content binary"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


class TableError(ValueError):
    """A stored table lacks a column that the jobs need."""


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str, optional: tuple[str, ...] = ()) -> DataFrame:
    """Read parquet table ``name``, check its columns and cast them to ``schema``.

    An absent ``optional`` column is null; any other one is an error.
    """
    path = table_path(tables_dir, name)
    df = spark.read.parquet(path)
    own = {c.strip().lower(): c for c in df.columns}
    wanted = [c.strip().rsplit(" ", 1) for c in schema.split(", ")]
    if missing := [c for c, _ in wanted if c not in own and c not in optional]:
        raise TableError(f"{path}: missing required column(s) {', '.join(missing)}")
    columns = [df[f"`{own[c]}`"] if c in own else F.lit(None) for c, _ in wanted]
    return df.select(*(x.cast(kind).alias(c) for x, (c, kind) in zip(columns, wanted)))


def read_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed contract rows, one per contract as delivered (repeats included)."""
    return read_table(spark, tables_dir, "subscriptions", SUBSCRIPTIONS_SCHEMA)


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw uploaded contract lines, every cell still text."""
    return read_table(spark, tables_dir, "subscription_uploads", UPLOADS_SCHEMA, optional=("ultima_fecha_pago",))


def read_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen churn-scoring models in long form, one row per (model, feature)."""
    return read_table(spark, tables_dir, "churn_models", MODELS_SCHEMA)


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved dashboard selections."""
    return read_table(spark, tables_dir, "report_requests", REQUESTS_SCHEMA)


def read_contract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole contract files as delivered, one per row."""
    return read_table(spark, tables_dir, "contract_files", FILES_SCHEMA)
