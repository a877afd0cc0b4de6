"""Data-quality jobs on the contract table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import quality
from churnlens.plans.common import contracts
from churnlens.session import output_path
from churnlens.sources.versions import publish


def repeated_contract_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts repeated with identical content, one row per group of copies."""
    return quality.repeated_contract_groups(contracts(spark, tables_dir))


_ALIKE = ", ".join(quality.CONTENT_COLUMNS)

REPEATED_CONTRACT_GROUPS_SQL = f"""SELECT min(row_id) AS first_row_id, CAST(count(*) AS BIGINT) AS copies,
       customer_id, product, start_ts, end_ts
FROM (SELECT row_id, customer_id, customer_code, customer_name, product,
             CASE WHEN isnan(unit_price) THEN 'NaN'::DOUBLE ELSE unit_price END AS unit_price,
             devices, start_ts, end_ts, loaded_at FROM subscriptions)
GROUP BY {_ALIKE} HAVING count(*) >= 2"""


def shared_name_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names shared by several customer ids."""
    return quality.shared_name_customers(contracts(spark, tables_dir))


SHARED_NAME_CUSTOMERS_SQL = """SELECT customer_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_ids,
       CAST(count(*) AS BIGINT) AS contracts
FROM subscriptions WHERE customer_name IS NOT NULL GROUP BY customer_name HAVING count(DISTINCT customer_id) >= 2"""


def contract_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each basic validity check of the contract table."""
    return quality.quality_counts(contracts(spark, tables_dir))


CONTRACT_QUALITY_COUNTS_SQL = f"""WITH g AS ({REPEATED_CONTRACT_GROUPS_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_id,
         count(*) FILTER (WHERE start_ts IS NULL) AS missing_start,
         count(*) FILTER (WHERE end_ts IS NULL) AS missing_end,
         count(*) FILTER (WHERE end_ts < start_ts) AS end_before_start,
         count(*) FILTER (WHERE year(end_ts) = 9999) AS open_ended,
         count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) AS missing_price,
         count(*) FILTER (WHERE unit_price = 0) AS zero_price,
         count(*) FILTER (WHERE product IS NULL) AS missing_product,
         (SELECT coalesce(sum(copies - 1), 0) FROM g) AS repeated_content
  FROM subscriptions)
SELECT "check", CAST(rows AS BIGINT) AS rows FROM c
UNPIVOT (rows FOR "check" IN (missing_customer_id, missing_start, missing_end, end_before_start, open_ended,
                              missing_price, zero_price, missing_product, repeated_content))"""


def contract_table_cleaning(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the contracts that figures can rely on, and those set aside with their reasons.

    Writes the tables ``contracts`` and ``set_aside`` as one version below
    ``target`` and returns the first.
    """
    checked = quality.with_faults(contracts(spark, tables_dir))
    usable = checked.where("size(reasons) = 0").drop("reasons")
    tables = {"contracts": quality.settled_contracts(usable), "set_aside": checked.where("size(reasons) > 0")}
    return publish(spark, target or output_path(spark, "contracts_clean", tables_dir), tables)["contracts"]


CONTRACT_TABLE_CLEANING_SQL = f"""WITH t AS (
  SELECT row_id, customer_id, upper(nullif(trim(customer_code, ' '), '')) AS code, nullif(trim(customer_name, ' '), '') AS name,
         nullif(trim(product, ' '), '') AS product, CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price, devices, start_ts, end_ts, loaded_at
  FROM subscriptions WHERE customer_id IS NOT NULL AND start_ts <= end_ts),
n AS (
  SELECT customer_id, name AS customer_name FROM t WHERE name IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, name DESC) = 1),
k AS (
  SELECT customer_id, code AS customer_code FROM t WHERE code IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, code DESC) = 1)
SELECT min(row_id) AS row_id, {_ALIKE}
FROM t LEFT JOIN n USING (customer_id) LEFT JOIN k USING (customer_id) GROUP BY {_ALIKE}"""
