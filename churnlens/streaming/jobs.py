"""Streaming jobs over contract rows and upload lines arriving as parquet files.

Every job reads a landing folder with a declared schema, keeps its progress
and state in a checkpoint location, and publishes complete
versions to an output folder, so that readers never find half a result. After
a stop (or a lost executor) a restart from the same checkpoint resumes from
the last committed batch: files are neither skipped nor read twice, state
stores are restored, and the publishing writes are idempotent per batch id.

No watermark is set: rows loaded months after their start still update their
own month or customer, since the business figures have no notion of "too late".
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions import month_end, nan_to_null
from churnlens.functions.numbers import exact_sum
from churnlens.operators.lifecycle import billed_months_expr, status_expr
from churnlens.operators.risk import risk_columns
from churnlens.rules import DEFAULT_RULES, Rules
from churnlens.sources.tables import SUBSCRIPTIONS_SCHEMA, UPLOADS_SCHEMA
from churnlens.sources.uploads import TYPED_LINE_COLUMNS, normalize_columns, type_contract_lines, typing_failures
from churnlens.sources.versions import publish, published


def read_landing(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the parquet files landing under ``source``, in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(df: DataFrame, checkpoint: str, mode: str, sink, available_now: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return sink(writer).start()


def _republish(path: str):
    """Publish every batch whole as the next version; a replayed batch gives the same rows again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch.sparkSession, path, {"rows": batch})
    return write


def status_counts_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, as_of: _dt.date,
    rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Contracts per lifecycle status on a fixed ``as_of``, republished after every batch.

    The state is four counters; each batch rewrites the small status table.
    """
    rows = read_landing(spark, source, SUBSCRIPTIONS_SCHEMA, max_files_per_trigger)
    counts = rows.select(status_expr(as_of, rules).alias("status")).groupBy("status").agg(
        F.count(F.lit(1)).alias("contracts"))
    return _start(counts, checkpoint, "complete", lambda w: w.foreachBatch(_republish(output)), available_now,
                  "status_counts")


def read_status_counts(spark: SparkSession, output: str) -> DataFrame:
    """The published status counts."""
    return published(spark, output, "rows")


def _distinct_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop repeated rows within each task, so a hot key sends few rows to the de-duplication shuffle."""
    for pdf in batches:
        if len(pdf):
            yield pdf.drop_duplicates()


def monthly_revenue_streams(
    spark: SparkSession, source: str, output: str, checkpoint: str, rules: Rules = DEFAULT_RULES,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> list[StreamingQuery]:
    """Two queries that keep the monthly revenue series by start month current.

    Sums (exact decimal revenue and price totals, price counts) are a
    streaming aggregate keyed by month, republished whole after each batch.
    Distinct starting customers are exact: a streaming de-duplication on
    (month, customer) emits each pair once, the first time it is seen
    (pairs are first de-duplicated inside each task), and
    each batch appends its new pairs per month under its own batch id (a
    replayed batch overwrites its own folder). A late row updates its own
    month, however old.
    """
    rows = read_landing(spark, source, SUBSCRIPTIONS_SCHEMA, max_files_per_trigger).where(
        F.col("start_ts").isNotNull()).withColumn("month_end", month_end(F.col("start_ts")))
    price = nan_to_null(F.col("unit_price"))
    value = price * billed_months_expr(rules)
    sums = rows.groupBy("month_end").agg(
        exact_sum(value).alias("revenue"),
        exact_sum(price).alias("price_total"),
        F.count(price).alias("prices"),
    )
    q_sums = _start(sums, os.path.join(checkpoint, "sums"), "complete",
                    lambda w: w.foreachBatch(_republish(os.path.join(output, "sums"))), available_now,
                    "monthly_revenue_sums")
    pairs = (
        rows.where(F.col("customer_id").isNotNull()).select("month_end", "customer_id")
        .mapInPandas(_distinct_pairs, "month_end date, customer_id long")
        .dropDuplicates()
    )

    def append_new_customers(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("month_end").agg(F.count(F.lit(1)).alias("new_customers"))
        counts.write.mode("overwrite").parquet(os.path.join(output, "new_customers", f"batch={batch_id}"))

    q_pairs = _start(pairs, os.path.join(checkpoint, "customers"), "append",
                     lambda w: w.foreachBatch(append_new_customers), available_now, "monthly_revenue_customers")
    return [q_sums, q_pairs]


def read_monthly_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The published monthly series: months with starts, revenue, customers, mean price."""
    sums = published(spark, os.path.join(output, "sums"), "rows")
    new = spark.read.schema("month_end date, new_customers bigint, batch int").option(
        "basePath", os.path.join(output, "new_customers")).parquet(os.path.join(output, "new_customers", "batch=*"))
    customers = new.groupBy("month_end").agg(F.sum("new_customers").alias("customers"))
    return sums.join(customers, "month_end", "left").select(
        "month_end",
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        (F.col("price_total").cast("double") / F.col("prices")).alias("mean_unit_price"),
    )


def risk_kpis_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, as_of: _dt.date,
    rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Customer risk counts on a fixed ``as_of``, kept current as contract rows arrive.

    A customer's worst rank only falls as rows arrive, so "customers whose
    worst rank is at most t" (t = 1, 2, 3) only grows. Each row with rank r
    marks its customer for every t >= r; a streaming de-duplication on
    (customer, t), whose state is the per-customer worst rank in another
    form, emits each mark once, the first time it is reached. Each batch adds
    its new marks per t to a tiny log (one folder per batch id, overwritten
    on replay) and republishes the KPI row from the log: high = marks at
    t = 1, medium = t = 2 minus t = 1, low = t = 3 minus t = 2.
    Rows are first de-duplicated inside each task, so a customer with a
    large share of the rows sends few rows to the shuffle.
    """
    rows = read_landing(spark, source, SUBSCRIPTIONS_SCHEMA, max_files_per_trigger)
    rank = risk_columns(as_of, rules)["risk_rank"]
    marks = rows.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.explode(F.sequence(rank, F.lit(3))).alias("threshold"))
    firsts = marks.mapInPandas(_distinct_pairs, "customer_id long, threshold int").dropDuplicates(
        ["customer_id", "threshold"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        counts = batch.groupBy("threshold").agg(F.count(F.lit(1)).alias("customers"))
        counts.write.mode("overwrite").parquet(os.path.join(output, "marks", f"batch={batch_id}"))
        totals = {r.threshold: r.customers for r in _read_marks(spark_, output).collect()}
        n1, n2, n3 = (int(totals.get(t, 0)) for t in (1, 2, 3))
        row = spark_.createDataFrame([(n3, n1, n2 - n1, n3 - n2)], "customers long, high long, medium long, low long")
        publish(spark_, os.path.join(output, "kpis"), {"rows": row.coalesce(1)})

    return _start(firsts, checkpoint, "append", lambda w: w.foreachBatch(write), available_now, "risk_kpis")


def _read_marks(spark: SparkSession, output: str) -> DataFrame:
    marks = os.path.join(output, "marks")
    return (
        spark.read.schema("threshold int, customers long, batch int").option("basePath", marks)
        .parquet(os.path.join(marks, "batch=*"))
        .groupBy("threshold").agg(F.sum("customers").alias("customers"))
    )


def read_risk_kpis(spark: SparkSession, output: str) -> DataFrame:
    """The published risk counts: customers, high, medium, low."""
    return published(spark, os.path.join(output, "kpis"), "rows")


def upload_ingest_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Type arriving upload lines and append them to the typed contract table.

    The parquet file sink commits each batch's files in its own log, so a
    restarted job neither loses a line nor writes one twice, and readers of
    ``target`` only ever see committed batches.
    """
    lines = normalize_columns(read_landing(spark, source, UPLOADS_SCHEMA, max_files_per_trigger))
    typed = type_contract_lines(lines).select(*TYPED_LINE_COLUMNS)
    return _start(typed, checkpoint, "append", lambda w: w.format("parquet").option("path", target),
                  available_now, "upload_ingest")


def upload_quality_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Typing failures per delivery, kept current as lines arrive; a delivery may span batches."""
    flags = typing_failures(read_landing(spark, source, UPLOADS_SCHEMA, max_files_per_trigger))
    counts = flags.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(c).alias(c) for c in ("missing_customer", "bad_start", "bad_end", "bad_price", "bad_devices")],
    )
    return _start(counts, checkpoint, "complete", lambda w: w.foreachBatch(_republish(output)), available_now,
                  "upload_quality")


def read_upload_quality(spark: SparkSession, output: str) -> DataFrame:
    """The published per-delivery typing failure counts."""
    return published(spark, output, "rows")
