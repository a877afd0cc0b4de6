"""Data-quality checks on the contract table: repeated contracts, ambiguous names, invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import tasks_for

# Contract fields compared when looking for repeated content (all but row_id).
CONTENT_COLUMNS = (
    "customer_id", "customer_code", "customer_name", "product", "unit_price", "devices",
    "start_ts", "end_ts", "loaded_at",
)

# Names of the per-row checks, in report order.
QUALITY_CHECKS = (
    "missing_customer_id", "missing_start", "missing_end", "end_before_start", "open_ended",
    "missing_price", "zero_price", "missing_product", "repeated_content",
)


def repeated_contract_groups(df: DataFrame) -> DataFrame:
    """Groups of two or more rows alike in every field but row_id.

    Grouping treats two nulls as equal and normalizes NaN, so two NaN prices
    match too. The aggregate combines partially per task, so a repeated
    contract's copies never need to meet in one task before being counted.
    """
    return (
        df.groupBy(*CONTENT_COLUMNS)
        .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_row_id", "copies", "customer_id", "product", "start_ts", "end_ts")
    )


def shared_name_customers(df: DataFrame) -> DataFrame:
    """Names (exact text) used by at least two distinct customer ids, with all their rows."""
    return (
        df.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(F.count_distinct("customer_id").alias("customer_ids"), F.count(F.lit(1)).alias("contracts"))
        .where(F.col("customer_ids") >= 2)
    )


def quality_counts(df: DataFrame) -> DataFrame:
    """Rows failing each basic check, one row per check, all nine always present.

    Eight checks are row-local and counted in one aggregate; repeated content
    is the rows of repeated groups beyond each group's first.
    """
    price = F.col("unit_price")
    row_checks = df.agg(
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer_id"),
        F.count_if(F.col("start_ts").isNull()).alias("missing_start"),
        F.count_if(F.col("end_ts").isNull()).alias("missing_end"),
        F.count_if(F.col("end_ts") < F.col("start_ts")).alias("end_before_start"),
        F.count_if(F.year("end_ts") == 9999).alias("open_ended"),
        F.count_if(price.isNull() | F.isnan(price)).alias("missing_price"),
        F.count_if(price == 0).alias("zero_price"),
        F.count_if(F.col("product").isNull()).alias("missing_product"),
    )
    repeats = repeated_contract_groups(df).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("repeated_content")
    )
    both = row_checks.crossJoin(repeats)
    entries = [F.struct(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("rows")) for name in QUALITY_CHECKS]
    return both.select(F.inline(F.array(*entries)))


# Checks that a contract must pass before figures can use it.
UNUSABLE = {
    "missing_customer_id": "customer_id is null",
    "missing_start": "start_ts is null",
    "missing_end": "end_ts is null",
    "end_before_start": "end_ts < start_ts",
}


# Rows of one customer that get their name together.
ACCOUNT_PART = 100_000


def with_faults(df: DataFrame) -> DataFrame:
    """Add ``reasons``, the names of the checks in ``UNUSABLE`` that a row fails."""
    return df.withColumn("reasons", F.array_compact(F.array(*(F.when(F.expr(test), F.lit(name)) for name, test in UNUSABLE.items()))))


def settled_contracts(df: DataFrame) -> DataFrame:
    """Usable contracts with tidy texts, one name and one code per customer, and repeats once.

    A customer's rows all get its most frequent name and its most frequent
    code, the latter in capitals; among equally frequent ones the largest wins.
    As these depend on the customer alone, repeats are found by the other
    columns, before names are added. An account with very many contracts is
    counted in parts and gets its name in parts of ``ACCOUNT_PART`` rows, so it
    costs no task more than others.
    """
    tidy = lambda c: F.nullif(F.trim(c), F.lit(""))
    price = F.col("unit_price")
    spelled = F.inline(F.array(*(F.struct(F.lit(c).alias("field"), text.alias("text")) for c, text in (
        ("customer_code", F.upper(tidy("customer_code"))), ("customer_name", tidy("customer_name"))))))
    counted = df.select("customer_id", spelled).where("text is not null").groupBy("customer_id", "field", "text").count()
    usual = lambda c: F.max(F.when(F.col("field") == c, F.struct("count", "text")))["text"].alias(c)
    chosen = counted.groupBy("customer_id").agg(usual("customer_code"), usual("customer_name"))

    rows = df.withColumns({"product": tidy("product"), "unit_price": F.when(~F.isnan(price), price)})
    tasks, own = tasks_for(df), [c for c in CONTENT_COLUMNS if c not in ("customer_code", "customer_name")]
    once = rows.select("row_id", *own).repartition(tasks, *own).groupBy(*own).agg(F.min("row_id").alias("row_id"))
    parts = F.ceil(F.count("*") / ACCOUNT_PART).alias("parts")
    large = F.broadcast(df.groupBy("customer_id").agg(parts).where("parts > 1"))  # at most one for every ACCOUNT_PART rows
    dealt = once.join(large, "customer_id", "left").withColumn("part", F.pmod(F.xxhash64("row_id"), F.coalesce("parts", F.lit(1)))).drop("parts")
    names = chosen.join(large, "customer_id", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
    return dealt.repartition(tasks, "customer_id", "part").join(names, ["customer_id", "part"], "left").select(df.columns)
