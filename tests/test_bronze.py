"""Test exactly-once ingestion of landing files. The malformed CSV data is synthetic."""

import os

import pytest

from skyledger.operators import file_audit, flow_log, versions
from skyledger.plans.update import run_update, update_bronze
from skyledger.schemas import FILING
from skyledger.sources import landing, sinks, storage
from skyledger.sources.tally import BatchCountStore
from skyledger.streaming.bronze import Bronze
from tests.builders import (
    bronze_rows,
    csv_text,
    flight,
    land,
    local_path,
    month_file_path,
    values,
)
from tests.comparison import assert_same_rows

JANUARY = month_file_path("2025-01")
FEBRUARY = month_file_path("2025-02")


def make_flights_csv(*flight_numbers: int) -> str:
    return csv_text(flight(flight_number=number) for number in flight_numbers)


def test_csv_round_trip_preserves_records(spark, lake):
    flights = [
        flight(),
        flight(),
        flight(
            year=1999, month=13, flightdate=None, flight_number=2**40, depdelay=-0.25
        ),
        flight(
            reporting_airline=" x1 ",
            origincityname='"Quoted", \\ é😀',
            tail_number="#1",
        ),
    ]
    land(lake.landing, JANUARY, csv_text(flights).replace("\n", "\r\n\n"))
    lake.bronze.load(lake.landing)
    expected = bronze_rows(spark, flights)
    assert_same_rows(
        lake.bronze.read().drop("ingested_at"), expected.drop("ingested_at")
    )


def test_malformed_values_become_null_without_affecting_other_fields(lake):
    malformed_values = {
        "year": "2025.0",
        "dayofweek": " 3",
        "flightdate": "2025-02-30",
        "crsdeptime": "2147483648",
        "depdelay": "NaN",
        "taxiout": "10d",
    }
    land(lake.landing, JANUARY, csv_text([flight(deptime="0705", **malformed_values)]))
    lake.bronze.load(lake.landing)
    assert values(lake.bronze.read(), *malformed_values) == [
        (None,) * len(malformed_values)
    ]
    assert values(lake.bronze.read(), "deptime", "distance") == [(705, 400.0)]


def test_rows_with_invalid_partition_path_are_counted_and_quarantined(lake):
    land(lake.landing, JANUARY, csv_text([flight(), flight(flightdate=None)]))
    land(lake.landing, "year=2025/month=1/late.csv", make_flights_csv(7, 8, 9))
    counts = lake.bronze.load(lake.landing)
    assert counts == {"lines": 5, "valid_partition": 2, "has_flight_date": 4}
    assert lake.bronze.read().count() == 2
    assert values(lake.bronze.dropped(), "flight_number") == [7, 8, 9]


def test_loads_new_and_replaced_files_once_and_skips_unchanged_files(lake):
    land(lake.landing, JANUARY, make_flights_csv(1, 2))
    land(lake.landing, month_file_path("2025-01", "bare"), make_flights_csv())
    assert lake.bronze.load(lake.landing)["lines"] == 2

    land(lake.landing, JANUARY, make_flights_csv(1, 2))
    land(lake.landing, FEBRUARY, make_flights_csv(3))
    os.utime(local_path(lake.landing) / FEBRUARY, (1e9, 1e9))
    assert lake.bronze.load(lake.landing)["lines"] == 3
    assert lake.bronze.load(lake.landing)["lines"] == 0

    loaded_rows = values(lake.bronze.read(), "ingested_at", "flight_number")
    assert [number for _, number in loaded_rows] == [1, 2, 1, 2, 3]


def test_interrupted_load_resumes_with_same_version(lake, stopped_at):
    for number, feed in enumerate("abc"):
        land(lake.landing, month_file_path("2025-01", feed), make_flights_csv(number))

    def is_second_manifest_write(_df, path, batch, *_):
        return path.endswith("loaded_files") and batch == "landed-1"

    with stopped_at(sinks, "write_batch", is_second_manifest_write):
        lake.bronze.load(lake.landing, bytes_per_batch=1)
    with pytest.raises(RuntimeError, match="broke off"):
        lake.bronze.stream()

    assert lake.bronze.read().count() == 1
    assert lake.bronze.load(lake.landing)["lines"] == 3
    assert lake.bronze.load(lake.landing)["lines"] == 0
    assert values(lake.bronze.read(), "flight_number") == [0, 1, 2]
    assert len(set(values(lake.bronze.read(), "ingested_at"))) == 1


def test_interrupted_load_does_not_duplicate_replaced_file(lake, stopped_at):
    land(lake.landing, JANUARY, make_flights_csv(1))
    lake.bronze.load(lake.landing)
    land(lake.landing, JANUARY, make_flights_csv(2))
    with stopped_at(
        sinks, "write_batch", lambda _df, path, *_: path.endswith("loaded_files")
    ):
        lake.bronze.load(lake.landing)
    lake.bronze.load(lake.landing)
    assert values(lake.bronze.read(), "flight_number") == [1, 2]


def test_declared_layout_supports_extra_and_reordered_columns(spark, lake):
    columns = ["Quarter", *reversed(FILING.names)]
    land(lake.landing, JANUARY, csv_text([flight(Quarter=1)], columns))
    bronze = Bronze(spark, f"{lake.root}/wide", [name.upper() for name in columns])
    bronze.load(lake.landing)
    expected = bronze_rows(spark, [flight()])
    assert_same_rows(bronze.read().drop("ingested_at"), expected.drop("ingested_at"))

    with pytest.raises(ValueError, match="exactly once: year"):
        Bronze(spark, f"{lake.root}/narrow", columns[:-1]).load(lake.landing)


@pytest.mark.parametrize(
    ("stop", "committed"),
    [
        ((storage, "rename_folder"), False),
        ((sinks, "write_batch"), False),
        (
            (sinks, "write_batch", lambda _df, path, *_: path.endswith("loaded_files")),
            False,
        ),
        ((BatchCountStore, "finish"), False),
        ((BatchCountStore, "close"), True),
        ((storage, "write_note", lambda _location, content: not content), True),
    ],
    ids=["queueing", "writing", "recording", "committing", "reporting", "closing"],
)
def test_file_replaced_after_failure_at_any_step_loads_as_newer_version(
    lake, stopped_at, stop, committed
):
    land(lake.landing, JANUARY, make_flights_csv(1))
    land(lake.landing, month_file_path("2025-01", "other"), make_flights_csv(2))
    land(lake.landing, "stray.csv", make_flights_csv(7, 8, 9))
    with stopped_at(*stop):
        run_update(lake, [update_bronze])
    assert values(lake.bronze.read(), "flight_number") == ([1, 2] if committed else [])

    land(lake.landing, JANUARY, make_flights_csv(3))
    run_update(lake, [update_bronze])
    bronze = lake.bronze.read()
    events = lake.flow_events()
    flight_numbers, ingest_times = zip(
        *values(bronze, "flight_number", "ingested_at"), strict=True
    )
    assert flight_numbers == ((1, 2, 3) if committed else (2, 3))
    assert ingest_times[-1] > ingest_times[0] or stop[1] == "rename_folder"
    assert values(versions.latest_file_version(bronze), "flight_number") == [2, 3]
    assert sum(values(flow_log.flow_metrics(events), "rows_out")) == len(flight_numbers)
    failure_counts = values(
        flow_log.expectation_totals(events), "expectation", "failed"
    )
    assert failure_counts == [("has_flight_date", 0), ("valid_partition", 3)]


def test_unusual_filenames_and_unreadable_files_do_not_block_load(lake, monkeypatch):
    filenames = ["at 10:30.csv", "old.csv.gz", "half.csv._COPYING_", "locked.csv"]
    paths = [f"year=2025/month=01/{name}" for name in filenames]
    for number, path in enumerate(paths):
        land(lake.landing, path, make_flights_csv(number))

    def open_unless_locked(location: str, open_file=storage.open_file):
        if "locked" in location:
            raise PermissionError("planned refusal")
        return open_file(location)

    with monkeypatch.context() as patch:
        patch.setattr(storage, "open_file", open_unless_locked)
        run_update(lake, [update_bronze])
    assert values(lake.bronze.read(), "flight_number", "source_file") == list(
        enumerate(paths[:3])
    )
    failed_files = lake.bronze.loaded_files().filter("problem LIKE '%planned refusal%'")
    assert values(failed_files, "source_file") == paths[3:]
    assert flow_log.flow_errors(lake.flow_events()).count() == 1

    assert lake.bronze.load(lake.landing)["lines"] == 1


def test_header_mapping_loads_mixed_layouts_in_one_run(spark, lake):
    swapped_columns = [
        {"depdelay": "arrdelay", "arrdelay": "depdelay"}.get(n, n) for n in FILING.names
    ]
    flights = [flight(Gate="G, 1", Stand=""), flight("2025-02-01")]
    land(
        lake.landing,
        JANUARY,
        "\ufeff" + csv_text(flights[:1], ["Gate", *FILING.names, "Stand"]),
    )
    land(lake.landing, FEBRUARY, csv_text(flights[1:], swapped_columns))
    bronze = Bronze(spark, f"{lake.root}/by_header", by_header=True)
    bronze.load(lake.landing)
    expected = bronze_rows(spark, flights).drop("ingested_at")
    assert_same_rows(bronze.read().drop("ingested_at", "further"), expected)
    assert values(bronze.read(), "month", "further") == [(1, {"gate": "G, 1"}), (2, {})]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1_000])
def test_chunks_contain_each_line_once_with_correct_line_number(
    spark, lake, chunk_bytes
):
    text = "é,b\r\n\n12345\n" + "long" * 9 + "\n\t\nx\nno end"
    land(lake.landing, "a b/é+%:.csv", text)
    chunks = landing.read_chunks(spark, lake.landing, chunk_bytes)
    actual = values(
        chunks.filter("content != ''"), "first_line", "content", "path", "header"
    )
    assert {row[2:] for row in actual} == {("a b/é+%:.csv", "é,b")}
    lines = [
        pair
        for first_line, content, *_ in actual
        for pair in enumerate(content.splitlines(True), first_line)
    ]
    assert lines == list(enumerate(text.splitlines(True), 1))


def test_audit_and_load_handle_blank_lines_consistently(spark, lake):
    land(lake.landing, JANUARY, make_flights_csv(1) + "\t\n \x0b \r\n\u00a0\n")
    findings = file_audit.find_rescued_values(
        landing.read_chunks(spark, lake.landing, chunk_bytes=100)
    )
    assert set(values(findings, "line_no")) == {5}
    assert lake.bronze.load(lake.landing)["lines"] == 2
