"""Tests that streaming jobs produce the same tables regardless of batching or interruptions."""

import shutil
from random import Random

import pytest

from skyledger.operators import rules
from skyledger.queries import streams
from skyledger.schemas import BRONZE
from skyledger.session import unless_configured
from skyledger.sources import sinks, storage
from skyledger.sources.tables import TABLES, read_parquet_stream, read_table_stream
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming import keyed_table, monitors
from skyledger.streaming.flights import (
    AirportDepartures,
    CurrentFlights,
    DistinctFilings,
)
from skyledger.streaming.keyed_table import KeyedTable, flight_day_period
from skyledger.streaming.silver import Silver
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    bronze_rows,
    cancelled_flight,
    flight,
    get_partition_sizes,
    list_parquet_files,
    utc,
    values,
    write_parquet,
)
from tests.comparison import assert_same_rows, run_sql


class FileStreamSource:
    """A Parquet streaming source that grows by one file at a time."""

    def __init__(self, spark, folder, schema=BRONZE):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._files = 0

    def add(self, *rows: dict):
        """Append the rows, if any, as a new file and return the whole table as a stream."""
        if rows:
            self._files += 1
            write_parquet(
                self._folder / f"{self._files}.parquet", list(rows), self._schema
            )
        return read_parquet_stream(self._spark, str(self._folder), self._schema)


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "feed")


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that spies on a function or method, recording `capture(*args)` per call."""

    def install_spy(target, name, capture) -> list:
        original, captured = getattr(target, name), []

        def spy(*args, **kwargs):
            captured.append(capture(*args))
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, spy)
        return captured

    return install_spy


def planned(df, operator: str) -> int:
    """Count the occurrences of `operator` in the physical plan of `df`."""
    return df._jdf.queryExecution().executedPlan().toString().count(operator)


def delete_checkpoint_commit(checkpoint_dir, batch_id: int) -> None:
    """Delete a commit log entry to simulate a crash just after batch `batch_id` was written."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def wrap_job_as_monitor(job_class):
    """Adapt a job class to the monitor interface: (stream, root directory) -> output table."""

    def run(stream_df, root):
        job = job_class(stream_df.sparkSession, root)
        job.catch_up(stream_df)
        return job.read()

    return run


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            wrap_job_as_monitor(CurrentFlights),
            "flights_raw",
            streams.FLIGHTS_UPSERT_SQL,
        ),
        (
            wrap_job_as_monitor(AirportDepartures),
            "flights_raw",
            streams.STREAM_AIRPORT_DEPARTURES_SQL,
        ),
        (
            wrap_job_as_monitor(DistinctFilings),
            "flights_raw",
            streams.STREAM_DISTINCT_FILINGS_SQL,
        ),
        (
            monitors.track_airline_headlines,
            "flights_raw",
            streams.STREAM_AIRLINE_KPI_SQL,
        ),
        (
            monitors.track_file_rejections,
            "flights_raw",
            streams.STREAM_REJECTION_MONITOR_SQL,
        ),
        (monitors.track_flow_health, "flow_events", streams.STREAM_FLOW_HEALTH_SQL),
        (monitors.track_report_alerts, "run_reports", streams.STREAM_REPORT_ALERTS_SQL),
    ],
    ids=[
        "current",
        "departures",
        "distinct",
        "headlines",
        "rejections",
        "flow_health",
        "alerts",
    ],
)
def test_output_is_unaffected_by_arrival_order_and_batch_replay(
    spark, tmp_path, awkward_data, job, table, sql
):
    rows = generate_edge_case_tables()[table]
    Random(0).shuffle(rows)
    feed = FileStreamSource(spark, tmp_path / "feed", TABLES[table])
    root = tmp_path / "job"
    job(feed.add(*rows[::2]), str(root))
    job(feed.add(*rows[1::2]), str(root))
    delete_checkpoint_commit(root / "checkpoint", 1)
    assert_same_rows(job(feed.add(), str(root)), run_sql(sql, awkward_data))


def test_correction_upserts_flight_and_rewrites_only_its_month_partition(
    spark, tmp_path, feed
):
    job = CurrentFlights(spark, str(tmp_path / "job"))
    job.catch_up(feed.add(flight(depdelay=40.0), flight("2025-02-01", depdelay=20.0)))
    files_before = list_parquet_files(str(tmp_path / "job" / "flights"))

    corrected = cancelled_flight(ingested_at=utc(2026, 1, 1))
    outdated = flight(depdelay=90.0, ingested_at=utc(2025, 1, 1))
    rejected = flight(distance=0.0, ingested_at=utc(2026, 2, 1))
    job.catch_up(feed.add(corrected, outdated, rejected, flight(flight_number=None)))

    assert values(job.read(), "month", "cancelled", "depdelay") == [
        (1, 1.0, None),
        (2, 0.0, 20.0),
    ]
    new_files = list_parquet_files(str(tmp_path / "job" / "flights")) - files_before
    assert [file.parent.name for file in new_files] == ["period=202501"]
    reasons = values(job.quarantined(), "rejection_reason")
    assert reasons == ["DQ07: Non-positive distance", "Incomplete flight key"]


def test_day_partitioned_table_rewrites_only_affected_partitions(spark, tmp_path, feed):
    job = CurrentFlights(spark, str(tmp_path / "job"), flight_day_period())
    job.catch_up(feed.add(flight("2025-01-01"), flight("2025-01-02")))
    job.catch_up(feed.add(flight("2025-01-02", flight_number=2)))
    written_days = sorted(
        file.parent.name[-2:] for file in list_parquet_files(str(tmp_path / "job"))
    )
    assert (written_days, values(job.read(), "dayofmonth")) == (
        ["01", "02", "02"],
        [1, 2, 2],
    )


@pytest.mark.parametrize(
    ("job_class", "tables"),
    [(CurrentFlights, 1), (AirportDepartures, 2), (DistinctFilings, 1)],
)
def test_output_file_count_is_independent_of_shuffle_partitions(
    spark, tmp_path, feed, job_class, tables
):
    flights = [flight(f"2025-0{n % 3 + 1}-01", flight_number=n) for n in range(300)]
    with unless_configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        job_class(spark, str(tmp_path / "job")).catch_up(feed.add(*flights))
    assert len(list_parquet_files(str(tmp_path / "job"))) == 3 * tables


@pytest.mark.parametrize("job_class", [CurrentFlights, AirportDepartures])
def test_merge_reads_batch_in_small_uncached_partitions(
    spark, tmp_path, bulky_data, watch, job_class
):
    def get_batch_stats(_table, changes_df, _resolve):
        return get_partition_sizes(changes_df), planned(changes_df, "InMemoryTableScan")

    batch_stats = watch(KeyedTable, "merge", get_batch_stats)
    job_class(spark, str(tmp_path / "job")).catch_up(
        read_table_stream(spark, bulky_data, "flights_raw")
    )
    assert batch_stats == [([500, 500, 500], 0)]


def test_large_merge_shuffles_once(spark, tmp_path, feed, watch, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_WRITER", 20)
    shuffle_counts = watch(
        VersionedTable, "publish", lambda _table, df, *_: planned(df, "Exchange")
    )
    job = CurrentFlights(spark, str(tmp_path / "job"))
    job.catch_up(
        feed.add(*(flight(f"2025-0{n % 2 + 1}-01", flight_number=n) for n in range(60)))
    )
    job.catch_up(feed.add(cancelled_flight("2025-02-01", ingested_at=utc(2026, 1, 1))))
    assert values(job.read(), "flight_number", "cancelled") == [
        (n, n == 1) for n in range(60)
    ]
    assert shuffle_counts == [1, 1]


@pytest.mark.parametrize("job_class", [CurrentFlights, AirportDepartures])
def test_large_merge_scales_beyond_session_shuffle_partitions(
    spark, tmp_path, feed, watch, monkeypatch, job_class
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_WRITER", 20)
    sizes = watch(
        VersionedTable, "publish", lambda _table, df, *_: get_partition_sizes(df)
    )
    flights = [flight(flight_number=n) for n in range(600)]
    with unless_configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        job_class(spark, str(tmp_path / "job")).catch_up(feed.add(*flights))
    assert sum(sizes[0]) == 600 and max(sizes[0]) <= 40


def test_large_filing_deduplication_shuffles_once(
    spark, tmp_path, feed, watch, monkeypatch
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_WRITER", 20)
    shuffle_counts = watch(sinks, "write_batch", lambda df, *_: planned(df, "Exchange"))
    filings = [flight(f"2025-0{n % 2 + 1}-01", flight_number=n) for n in range(59)]
    filings.append(flight(flight_number=59, flightdate=None))
    job = DistinctFilings(spark, str(tmp_path / "job"))
    job.catch_up(feed.add(*filings[20:] * 2))
    job.catch_up(feed.add(*filings))
    delete_checkpoint_commit(tmp_path / "job" / "checkpoint", 1)
    job.catch_up(feed.add())
    assert values(job.read(), "flight_number") == list(range(60))
    assert shuffle_counts == [1, 1, 1]


def test_filings_are_deduplicated_in_small_partitions(
    spark, tmp_path, bulky_data, watch
):
    sizes = watch(
        DistinctFilings, "_append_unseen", lambda _job, df, _: get_partition_sizes(df)
    )
    job = DistinctFilings(spark, str(tmp_path / "job"))
    job.catch_up(read_table_stream(spark, bulky_data, "flights_raw"))
    assert sizes == [[500, 500, 500]]


def test_correction_retracts_previous_values_from_daily_aggregates(
    spark, tmp_path, feed
):
    job = AirportDepartures(spark, str(tmp_path / "job"))
    job.catch_up(feed.add(flight(depdelay=40.0), flight("2025-02-01", depdelay=20.0)))
    job.catch_up(feed.add(cancelled_flight(ingested_at=utc(2026, 1, 1))))
    job.catch_up(feed.add(flight(distance=0.0, ingested_at=utc(2026, 2, 1))))
    metrics = values(job.read(), "flights", "cancelled_flights", "delay_minutes")
    assert metrics == [(1, 0, 20.0), (1, 1, 0.0)]


def test_interrupted_merge_commit_preserves_existing_flights(
    spark, tmp_path, feed, stopped_at
):
    job = CurrentFlights(spark, str(tmp_path / "job"))
    job.catch_up(feed.add(flight(flight_number=1)))
    with stopped_at(storage, "write_note"):
        job.catch_up(feed.add(flight(flight_number=2)))
    assert values(job.read(), "flight_number") == [1]

    job.catch_up(feed.add())
    assert values(job.read(), "flight_number") == [1, 2]


def test_silver_recovers_from_crash_between_clean_and_rejected_writes(
    spark, tmp_path, feed
):
    silver = Silver(spark, str(tmp_path / "silver"))
    generation_dir = tmp_path / "silver" / "initial"
    silver.catch_up(feed.add(flight(flight_number=1)))
    first_batch_files = list_parquet_files(str(generation_dir))
    duplicate_rows = [
        flight(flight_number=2, year=None),
        flight(flight_number=3, month=13),
    ] * 2
    silver.catch_up(feed.add(*duplicate_rows))
    shutil.rmtree(generation_dir / "tables" / "table=flights_rejected")
    delete_checkpoint_commit(generation_dir / "checkpoint", 1)

    assert silver.catch_up(feed.add()) == {"flights_clean": 2, "flights_rejected": 2}
    assert not silver.catch_up(feed.add())
    assert values(silver.clean(), "flight_number", "year") == [
        (1, 2025),
        (2, None),
        (2, None),
    ]
    assert values(silver.rejected(), "flight_number", "month") == [(3, 13), (3, 13)]
    assert first_batch_files < list_parquet_files(str(generation_dir))


def test_silver_writes_many_month_partitions_without_sorting(
    spark, tmp_path, feed, watch
):
    days = [
        f"{year}-{month:02d}-01" for year in range(2022, 2026) for month in range(1, 13)
    ]
    variants = [{}, {}, {"year": None}, {"origin": None}, {"month": None}]
    flights = [flight(day, **overrides) for day in days for overrides in variants]
    batch_confs = watch(
        sinks, "write_batch", lambda df, *_: df.sparkSession.conf.getAll
    )
    silver = Silver(spark, str(tmp_path / "silver"))
    silver.catch_up(feed.add(*flights))
    assert_same_rows(silver.scored(), rules.score(bronze_rows(spark, flights)))

    # A task falls back to sorting once it reaches the limit on concurrent file writers.
    (conf,) = batch_confs
    max_writers = int(conf["spark.sql.maxConcurrentOutputFileWriters"])
    assert (
        len(list_parquet_files(str(tmp_path / "silver"))) == 48 + 48 + 12 < max_writers
    )
    assert max_writers * int(conf["parquet.page.size"]) <= 8 << 20
    assert spark.conf.get("parquet.page.size", None) is None


def test_rebuild_is_atomic_and_persists_its_rules(spark, tmp_path, feed, stopped_at):
    silver = Silver(spark, str(tmp_path / "silver"))
    stricter_rules = [
        *rules.RULES,
        rules.Rule("S1", "Divides nine", "Major", "9 % flight_number = 0"),
    ]
    silver.catch_up(feed.add(flight(flight_number=1), flight(flight_number=2)))
    with stopped_at(sinks, "write_batch"):
        silver.rebuild(feed.add(), stricter_rules)
    assert values(silver.clean(), "flight_number") == [1, 2]

    silver.rebuild(feed.add(), stricter_rules)
    silver.catch_up(feed.add(flight(flight_number=3), flight(flight_number=0)))
    assert values(silver.clean(), "flight_number") == [0, 2]
    assert values(silver.rejected(), "flight_number") == [1, 3]
