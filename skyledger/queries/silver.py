"""Queries that validate bronze rows and split them into clean and rejected silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, lit

from skyledger.functions.months import load_month
from skyledger.operators import rules, steward_rules
from skyledger.plans.maintenance import apply_steward_rules
from skyledger.queries.common import (
    LOAD_MONTH,
    read_bronze,
    read_clean,
    create_empty_lake,
    read_scored,
)
from skyledger.sources.tables import read_table, read_table_stream


def silver_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bronze row with the names of the quality rules it violates."""
    return read_scored(spark, data_dir)


SILVER_SCORED_SQL = """
SELECT *, nullif(concat_ws(' | ',
  if(ingest_year IS NULL OR month IS NULL OR dayofmonth IS NULL, 'DQ01: Null flight date', NULL),
  if(reporting_airline IS NULL, 'DQ02: Null airline', NULL),
  if(origin IS NULL OR dest IS NULL, 'DQ03: Null route', NULL),
  if(distance IS NULL, 'DQ04: Null distance', NULL),
  if(month NOT BETWEEN 1 AND 12, 'DQ05: Invalid month', NULL),
  if(dayofmonth NOT BETWEEN 1 AND 31, 'DQ06: Invalid day', NULL),
  if(distance <= 0, 'DQ07: Non-positive distance', NULL),
  if(depdelay NOT BETWEEN -60 AND 1440, 'DQ08: DepDelay out of range', NULL),
  if(arrdelay NOT BETWEEN -60 AND 1440, 'DQ09: ArrDelay out of range', NULL),
  if(least(deptime, arrtime) < 0 OR greatest(deptime, arrtime) > 2400, 'DQ10: Invalid time', NULL),
  if(cancelled = 1 AND arrtime IS NOT NULL, 'DQ11: Cancelled with arrival time', NULL),
  if(cancelled = 1 AND arrdelay IS NOT NULL, 'DQ12: Cancelled with arrival delay', NULL),
  if(cancelled = 0 AND diverted = 0 AND deptime IS NULL,
     'DQ13: Operated flight missing deptime', NULL),
  if(airtime > actualelapsedtime, 'DQ14: Airtime exceeds elapsed time', NULL),
  if(origin = dest, 'DQ15: Origin equals destination', NULL)), '') AS rejection_reason
FROM flights_raw
"""


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that pass every quality rule. These are the source for all gold tables."""
    return read_clean(spark, data_dir)


SILVER_CLEAN_SQL = f"SELECT * FROM ({SILVER_SCORED_SQL}) WHERE rejection_reason IS NULL"


def silver_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected rows with their rejection reasons and file lineage, for data stewards."""
    return rules.rejected_rows(read_bronze(spark, data_dir))


SILVER_REJECTED_SQL = (
    f"SELECT * FROM ({SILVER_SCORED_SQL}) WHERE rejection_reason IS NOT NULL"
)


def silver_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into both silver tables and count rows by load month, table and reason."""
    silver = create_empty_lake(spark).silver
    silver.catch_up(read_table_stream(spark, data_dir, "flights_raw"))
    clean_df = silver.clean().withColumn("table_name", lit("silver_clean"))
    rejected_df = silver.rejected().withColumn("table_name", lit("silver_rejected"))
    grouped = clean_df.union(rejected_df).groupBy(
        load_month(), "table_name", "rejection_reason"
    )
    return grouped.agg(count("*").alias("row_count"))


SILVER_SPLIT_SQL = f"""
SELECT {LOAD_MONTH} AS load_month,
  if(rejection_reason IS NULL, 'silver_clean', 'silver_rejected') AS table_name,
  rejection_reason, count(*) AS row_count
FROM ({SILVER_SCORED_SQL}) GROUP BY ALL
"""


def steward_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each steward rule's status (`fired`, `silent` or `invalid`) and violation count."""
    rules_df = read_table(spark, data_dir, "steward_rules")
    return steward_rules.check_rules(read_bronze(spark, data_dir), rules_df)


def silver_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver tables, then rebuild them with the steward rules added.

    Returns the rebuilt tables' row counts by load month and rejection reason. `newly_rejected`
    flags groups of rejected rows that were clean before the rebuild.
    """
    silver = create_empty_lake(spark).silver
    bronze_stream = read_table_stream(spark, data_dir, "flights_raw")
    silver.catch_up(bronze_stream)
    original_rules = silver.rules
    rules_df = read_table(spark, data_dir, "steward_rules")
    apply_steward_rules(silver, rules_df, read_bronze(spark, data_dir), bronze_stream)

    is_newly_rejected = col("rejection_reason").isNotNull() & ~rules.violates_any(
        original_rules
    )
    grouped = silver.scored().groupBy(load_month(), "rejection_reason")
    return grouped.agg(
        count("*").alias("row_count"),
        bool_and(is_newly_rejected).alias("newly_rejected"),
    )
