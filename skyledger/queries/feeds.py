"""Queries over mixed-schema feeds and their extra columns."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.gold.store import Gold
from skyledger.plans.update import run_update, update_bronze, update_silver
from skyledger.queries.common import (
    FILING_COLUMNS,
    LOAD_MONTH,
    count_sql,
    file_lines_sql,
    create_lake_with_feeds,
    ratio_sql,
)
from skyledger.queries.silver import SILVER_CLEAN_SQL
from skyledger.schemas import FILING
from skyledger.sources.filings import format_extra_fields

# Data lines eligible for bronze ingestion, across all versions of the feed files.
FEED_LINES_SQL = f"""
SELECT * FROM ({file_lines_sql("feed_files", by_header=True)})
WHERE line_no > 1 AND {LOAD_MONTH} IS NOT NULL
"""


def bronze_header_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files, mapping columns by header, and return bronze with extra columns as text."""
    lake = create_lake_with_feeds(spark, data_dir)
    run_update(lake, [update_bronze])
    return (
        lake.bronze.read()
        .withColumn("further_values", format_extra_fields())
        .drop("further")
    )


# Expected output of `bronze_header_ingest`, excluding the ingestion timestamp.
LOADED_FEEDS_SQL = f"""
SELECT {FILING_COLUMNS}, source_file, ingest_year, ingest_month,
  list_aggregate([
    name || '=' || fields[list_position(names, name)]
    FOR name IN list_sort(list_distinct(names))
    IF NOT list_contains({["", *FILING.names]}, name) AND fields[list_position(names, name)] <> ''
  ], 'string_agg', ' | ') AS further_values
FROM ({FEED_LINES_SQL}) WHERE is_newest
"""


def diversion_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where diverted flights landed, how many reached their destination, and their delay.

    Propagates the source files' extra columns through bronze and silver into this gold table.
    """
    lake = create_lake_with_feeds(spark, data_dir)
    run_update(lake, [update_bronze, update_silver])
    gold = Gold(spark, f"{lake.root}/gold", packaged=["diversion_analysis"])
    gold.refresh(lake.silver.clean())
    return gold.read("diversion_analysis")


def _numeric_field_sql(name: str) -> str:
    field_expr = f"fields[list_position(names, '{name}')]"
    return f"if(regexp_full_match({field_expr}, '-?[0-9]+([.][0-9]+)?'), {field_expr}, NULL)::DOUBLE"


DIVERSION_ANALYSIS_SQL = f"""
WITH flights_raw AS MATERIALIZED (SELECT * FROM ({FEED_LINES_SQL}) WHERE is_newest)
SELECT year, month, dest, diversion_airport, count(*) AS diverted_flights,
  {count_sql("reached")} AS reached_flights,
  {ratio_sql("sum(minutes)", "count(minutes)")} AS avg_arr_delay_min
FROM (
  SELECT *, nullif(fields[list_position(names, 'div1airport')], '') AS diversion_airport,
    {_numeric_field_sql("divreacheddest")} = 1 AS reached,
    if(reached, {_numeric_field_sql("divarrdelay")}, NULL) AS minutes
  FROM ({SILVER_CLEAN_SQL}) WHERE diverted = 1)
GROUP BY ALL
"""
