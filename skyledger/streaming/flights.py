"""Streaming jobs that deduplicate bronze records and apply corrections.

They accept arbitrarily late data, so their state is as large as the data itself. It lives in their
partitioned output tables rather than Spark's state store, and a batch reads only the months it
affects. Batches are re-read for each use because caching takes ten times their size on disk.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from skyledger.functions.flights import DELAY_THRESHOLD_MINUTES, has_flight_key, sum_if
from skyledger.operators.rules import score
from skyledger.operators.versions import flight_record_candidates, newest_per_flight
from skyledger.schemas import (
    BRONZE,
    DATE,
    DOUBLE,
    FILING,
    LONG,
    SILVER,
    TEXT,
    build_schema,
)
from skyledger.session import WIDE_ROW_SPLITS, with_size_limits
from skyledger.sources import sinks
from skyledger.sources.tables import read_or_empty
from skyledger.streaming.keyed_table import (
    KeyedTable,
    flight_month_period,
    repartition_for_write,
    get_distinct_periods,
)

INCOMPLETE_KEY = "Incomplete flight key"

_DEPARTURES_SCHEMA = build_schema(
    origin=TEXT,
    flightdate=DATE,
    flights=LONG,
    cancelled_flights=LONG,
    delayed_flights=LONG,
    delay_minutes=DOUBLE,
)


def aggregate_daily_departures(flights_df: DataFrame) -> DataFrame:
    """Aggregate flights, cancellations and departure delays by airport and day."""
    is_delayed = (col("cancelled") == 0) & (col("depdelay") > DELAY_THRESHOLD_MINUTES)
    return flights_df.groupBy("origin", "flightdate").agg(
        count("*").alias("flights"),
        count_if(col("cancelled") == 1).alias("cancelled_flights"),
        count_if(is_delayed).alias("delayed_flights"),
        sum_if(is_delayed, "depdelay").alias("delay_minutes"),
    )


class CurrentFlights:
    """Maintains the latest record per flight under `root`, so corrections need no reprocessing.

    A merge rewrites each affected `period`: a month by default, or a day with `flight_day_period()`.
    """

    def __init__(self, spark: SparkSession, root: str, period: Column | None = None):
        period = flight_month_period() if period is None else period
        self.spark = spark
        self.flights = KeyedTable(spark, f"{root}/flights", BRONZE, period)
        self._quarantine = f"{root}/quarantine"
        self._checkpoint = f"{root}/checkpoint"

    def read(self) -> DataFrame:
        """Read the latest record for each flight."""
        return self.flights.read()

    def quarantined(self) -> DataFrame:
        """Read the rows quarantined for failing a validation rule or having an incomplete key."""
        return read_or_empty(self.spark, self._quarantine, SILVER)

    def catch_up(self, bronze_stream: DataFrame) -> None:
        """Upsert the unprocessed rows from `bronze_stream`."""
        with with_size_limits(self.spark, WIDE_ROW_SPLITS):
            sinks.process_available_batches(
                score(bronze_stream), self._merge, self._checkpoint
            )

    def _merge(self, scored_df: DataFrame, batch_id: int) -> None:
        is_valid = col("rejection_reason").isNull() & has_flight_key()
        rejected_df = scored_df.filter(~is_valid).fillna(
            {"rejection_reason": INCOMPLETE_KEY}
        )
        sinks.write_batch(rejected_df.hint("rebalance"), self._quarantine, batch_id)
        self.flights.merge(
            scored_df.filter(is_valid).drop("rejection_reason"), newest_per_flight
        )


class AirportDepartures:
    """Maintains daily departure metrics per airport under `root`, from each flight's latest record.

    Metrics for each affected month are recomputed from its merged records. A correction therefore
    replaces the previous record's contribution, and replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._departures = KeyedTable(
            spark, f"{root}/departures", _DEPARTURES_SCHEMA, flight_month_period()
        )
        self._records = f"{root}/records"
        self._checkpoint = f"{root}/checkpoint"

    def read(self) -> DataFrame:
        """Read the departure metrics for every airport and day."""
        return self._departures.read()

    def catch_up(self, bronze_stream: DataFrame) -> None:
        """Update the metrics with the unprocessed rows from `bronze_stream`."""
        with with_size_limits(self.spark, WIDE_ROW_SPLITS):
            sinks.process_available_batches(
                flight_record_candidates(bronze_stream, through="cancelled"),
                self._revise,
                self._checkpoint,
            )

    def _revise(self, updates_df: DataFrame, _batch_id: int) -> None:
        records_table = KeyedTable(
            self.spark, self._records, updates_df.schema, flight_month_period()
        )
        affected_periods = records_table.merge(updates_df, newest_per_flight)
        self._departures.replace(
            aggregate_daily_departures(records_table.read(affected_periods))
        )


class DistinctFilings:
    """Maintains a table of filings under `root`, deduplicated across all files and loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._path = f"{root}/filings"
        self._checkpoint = f"{root}/checkpoint"

    def read(self) -> DataFrame:
        """Read all distinct filings written so far."""
        return self._stored().selectExpr(*FILING.names)

    def catch_up(self, bronze_stream: DataFrame) -> None:
        """Append the filings from `bronze_stream` that are not already in the table."""
        with with_size_limits(self.spark, WIDE_ROW_SPLITS):
            sinks.process_available_batches(
                bronze_stream.selectExpr(*FILING.names),
                self._append_unseen,
                self._checkpoint,
            )

    def _stored(self) -> DataFrame:
        return read_or_empty(
            self.spark, self._path, build_schema(FILING, period=TEXT, batch=LONG)
        )

    def _append_unseen(self, filings_df: DataFrame, batch_id: int) -> None:
        candidates_df = filings_df.withColumn("seen", lit(False))
        if batch_id > 0:
            in_affected_period = col("period").isin(
                get_distinct_periods(filings_df, flight_month_period())
            )
            # A replayed batch must not be deduplicated against its own previous output.
            existing_df = self._stored().filter(
                in_affected_period & (col("batch") < batch_id)
            )
            candidates_df = candidates_df.union(
                existing_df.selectExpr(*FILING.names, "true AS seen")
            )
        distinct_df = candidates_df.groupBy(*FILING.names).agg(
            bool_or("seen").alias("seen")
        )
        new_filings_df = distinct_df.filter(~col("seen")).drop("seen")
        output_df = repartition_for_write(
            new_filings_df, flight_month_period(), candidates_df.count()
        )
        sinks.write_batch(output_df, self._path, batch_id, ["period"])
