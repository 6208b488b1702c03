"""Streaming aggregations that incrementally update small output tables.

State is one row per output row and is stored in the stream's checkpoint. There is no watermark, so
a late row always updates the month, file or day it belongs to. Each function takes a stream and a
dedicated directory, processes the new data, and returns the output table.

The aggregates only reflect appends. After older versions are deleted from bronze, restart the
monitors that read from it in a new directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct

from skyledger.functions.flights import percent
from skyledger.functions.months import utc_date
from skyledger.operators import alerts, flow_log, volume
from skyledger.operators.quality import REJECTION_CEILING_PCT
from skyledger.operators.rules import CRITICAL, RULES, violates_any, clean_rows
from skyledger.sources import sinks
from skyledger.streaming.keyed_table import KeyedTable, as_period, computed_once


def _upsert_streaming_aggregate(
    agg_df: DataFrame, keys: Sequence[str], year: Column, root: str
) -> DataFrame:
    """Upsert each batch of a streaming aggregate into a table partitioned by `year`."""
    table = KeyedTable(
        agg_df.sparkSession, f"{root}/table", agg_df.schema, as_period(year)
    )
    metrics = struct(*(name for name in agg_df.columns if name not in keys))

    def get_latest_per_key(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*keys).agg(max_by(metrics, "is_new").alias("figures"))
        return latest_df.select(*keys, "figures.*")

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        with computed_once(updates_df):
            table.merge(updates_df, get_latest_per_key)

    sinks.process_available_batches(
        agg_df, upsert_batch, f"{root}/checkpoint", output_mode="update"
    )
    return table.read()


def track_airline_headlines(bronze: DataFrame, root: str) -> DataFrame:
    """Track flight counts, on-time performance and mean delay per airline and flight month."""
    agg_df = volume.airline_headlines(clean_rows(bronze))
    return _upsert_streaming_aggregate(
        agg_df, ["year", "month", "reporting_airline"], col("year"), root
    )


def track_file_rejections(bronze: DataFrame, root: str) -> DataFrame:
    """The rejection rate of every loaded file, and whether it is above the ceiling."""
    keys = ["source_file", "ingested_at"]
    has_critical_violation = violates_any(
        [rule for rule in RULES if rule.category == CRITICAL]
    )
    agg_df = (
        bronze.groupBy(*keys)
        .agg(
            count("*").alias("total_rows"),
            count_if(violates_any()).alias("rejected_rows"),
            count_if(has_critical_violation).alias("critical_rows"),
        )
        .withColumn("rejection_pct", percent(col("rejected_rows"), col("total_rows")))
        .withColumn("breached", col("rejection_pct") > REJECTION_CEILING_PCT)
    )
    return _upsert_streaming_aggregate(
        agg_df, keys, F.year(utc_date("ingested_at")), root
    )


def track_flow_health(events: DataFrame, root: str) -> DataFrame:
    """Track counts of events, errors, warnings and rows written per day and flow."""
    agg_df = flow_log.daily_flow_health(events)
    return _upsert_streaming_aggregate(
        agg_df, ["event_date", "flow_name"], F.year("event_date"), root
    )


def track_report_alerts(reports: DataFrame, root: str) -> DataFrame:
    """Maintain one alert for each run report that contains a warning or an error."""
    agg_df = alerts.report_alerts(reports)
    return _upsert_streaming_aggregate(
        agg_df, ["generated_at"], F.year(utc_date("generated_at")), root
    )
