"""Tests for quality, operations, version and route queries against hand-calculated values."""

import json
from datetime import timedelta

import pytest

from skyledger.queries import analytics, operations, quality, versions
from tests.builders import cancelled_flight, create_data_dir, flight, utc, values

LATER_INGESTION = {"ingested_at": utc(2026, 1, 1)}


@pytest.fixture(scope="module")
def faults(tmp_path_factory) -> str:
    """Create data with 5% rejected rows in December, 6% in January, 10% in March (no February)."""
    december = [flight("2024-12-01")] * 19 + [flight("2024-12-01", distance=0.0)]
    january = [flight()] * 47 + [flight(distance=0.0, dest="AAA")]
    january += [flight(dest="AAA"), cancelled_flight(origin=None)]
    march = [flight("2025-03-01")] * 9 + [flight("2025-03-01", dayofmonth=0)]
    return create_data_dir(
        tmp_path_factory.mktemp("faults"), flights_raw=december + january + march
    )


def silent(*fired_ids: int) -> tuple[int, str]:
    return 15 - len(fired_ids), ", ".join(
        f"DQ{n:02d}" for n in range(1, 16) if n not in fired_ids
    )


EXPECTED_QUALITY_RESULTS = {
    quality.dq_rule_counts: [
        ("2024-12", "DQ07", "DQ07: Non-positive distance", "Major", 1, 1),
        ("2025-01", "DQ03", "DQ03: Null route", "Critical", 1, 2),
        ("2025-01", "DQ07", "DQ07: Non-positive distance", "Major", 1, 3),
        ("2025-01", "DQ15", "DQ15: Origin equals destination", "Logical", 2, 1),
        ("2025-03", "DQ06", "DQ06: Invalid day", "Major", 1, 1),
    ],
    quality.dq_severity_counts: [
        ("2024-12", "Critical", 0, 0, 0),
        ("2024-12", "Logical", 0, 0, 0),
        ("2024-12", "Major", 1, 1, 1),
        ("2025-01", "Critical", 1, 1, 1),
        ("2025-01", "Logical", 2, 2, 1),
        ("2025-01", "Major", 1, 1, 1),
        ("2025-03", "Critical", 0, 0, 0),
        ("2025-03", "Logical", 0, 0, 0),
        ("2025-03", "Major", 1, 1, 1),
    ],
    quality.dq_silent_rules: [
        ("2024-12", *silent(7)),
        ("2025-01", *silent(3, 7, 15)),
        ("2025-03", *silent(6)),
    ],
    quality.dq_new_failure_modes: [("2025-01", "DQ03", 1), ("2025-01", "DQ15", 2)],
    quality.dq_rejection_rate: [
        ("2024-12", 20, 19, 1, 5.0, "INFO"),
        ("2025-01", 50, 47, 3, 6.0, "ERROR"),
        ("2025-03", 10, 9, 1, 10.0, "ERROR"),
    ],
    quality.dq_rejection_drift: [
        ("2024-12", 5.0, 0, None, None, "INFO"),
        ("2025-01", 6.0, 1, 5.0, 1.0, "INFO"),
        ("2025-03", 10.0, 2, 5.5, 4.5, "WARN"),
    ],
    quality.dq_rule_pairs: [("DQ07", "DQ15", 1, 2, 2, 1 / 3)],
    quality.dq_airline_scorecard: [
        ("2024-12", "X1", 20, 1, 0, 5.0, "DQ07", 1),
        ("2025-01", "X1", 50, 3, 1, 6.0, "DQ15", 2),
        ("2025-03", "X1", 10, 1, 0, 10.0, "DQ06", 1),
    ],
}


@pytest.mark.parametrize(
    "query", EXPECTED_QUALITY_RESULTS, ids=lambda query: query.__name__
)
def test_quality_query_returns_expected_rows(spark, faults, query):
    assert values(query(spark, faults)) == EXPECTED_QUALITY_RESULTS[query]


@pytest.fixture(scope="module")
def log(tmp_path_factory) -> str:
    """Create events for two updates of one flow; the second takes 3x as long and has six errors."""
    events = []

    def add_event(
        update_id: str,
        offset_seconds: float,
        event_type: str,
        message: str | None = None,
        **progress,
    ) -> None:
        events.append(
            {
                "event_id": len(events),
                "event_time": utc(2025, 1, 1) + timedelta(seconds=offset_seconds),
                "origin": {"update_id": update_id, "flow_name": "a.gold.b"},
                "event_type": event_type,
                "level": "ERROR" if event_type == "failure" else "INFO",
                "message": message,
                "details": json.dumps({"flow_progress": progress}),
            }
        )

    def build_expectations(**failures: int) -> dict:
        results = [
            {"name": k, "passed_records": 5, "failed_records": n}
            for k, n in failures.items()
        ]
        return {"expectations": results}

    add_event(
        "u1",
        0,
        "planning_information",
        "Flow 'a.gold.b' is executed as ROW_BASED. Done.",
    )
    add_event(
        "u1",
        0,
        "flow_progress",
        metrics={"num_output_rows": 7},
        data_quality=build_expectations(other=0),
    )
    add_event("u1", 10.9, "flow_progress", metrics={"num_output_rows": "3"})
    add_event(
        "u2", 60, "planning_information", "'a.gold.b' executed as COMPLETE_RECOMPUTE"
    )
    add_event(
        "u2",
        60,
        "flow_progress",
        data_quality=build_expectations(valid_partition=1, other=4),
    )
    add_event(
        "u2", 90, "flow_progress", data_quality=build_expectations(valid_partition=2)
    )
    for number in range(6):
        add_event("u2", 91, "failure", str(number) * 301)
    return create_data_dir(tmp_path_factory.mktemp("log"), flow_events=events)


# Expected rows, excluding timestamp columns.
EXPECTED_OPERATIONS_RESULTS = {
    operations.ops_latest_run: [("u2", "u2", None)],
    operations.ops_expectations: [
        ("u1", "other", 5, 0, "INFO", "clean"),
        ("u2", "other", 5, 4, "WARN", "retained, warning only"),
        ("u2", "valid_partition", 10, 3, "WARN", "rows DROPPED before Silver"),
    ],
    operations.ops_planning_technique: [
        (0, "u1", "a.gold.b", "ROW_BASED", False),
        (3, "u2", "a.gold.b", "COMPLETE_RECOMPUTE", True),
    ],
    operations.ops_gold_recomputes: [
        ("u1", 1, 0, "", "INFO"),
        ("u2", 1, 1, "a.gold.b", "WARN"),
    ],
    operations.ops_flow_metrics: [
        ("u1", "a.gold.b", 2, 10, 10),
        ("u2", "a.gold.b", 2, 30, 0),
    ],
    operations.ops_flow_errors: [
        ("u2", rank, 12 - rank, "a.gold.b", str(6 - rank) * 300, 6)
        for rank in range(1, 6)
    ],
    operations.ops_flow_slowdowns: [
        ("u1", "a.gold.b", 10, None, None, "ROW_BASED"),
        ("u2", "a.gold.b", 30, 10.0, 3.0, "COMPLETE_RECOMPUTE"),
    ],
}


def collect_without_timestamps(df) -> list[tuple]:
    return values(df, *(name for name, dtype in df.dtypes if dtype != "timestamp"))


@pytest.mark.parametrize(
    "query", EXPECTED_OPERATIONS_RESULTS, ids=lambda query: query.__name__
)
def test_operations_query_returns_expected_rows(spark, log, query):
    assert (
        collect_without_timestamps(query(spark, log))
        == EXPECTED_OPERATIONS_RESULTS[query]
    )


def test_reloaded_month_reports_added_changed_and_removed_flights(spark, tmp_path):
    unchanged, changed, removed, added = (
        flight(flight_number=number) for number in range(4)
    )
    initial_rows = [unchanged, unchanged, changed | {"arrdelay": 16.0}, removed]
    data_dir = create_data_dir(
        tmp_path,
        flights_raw=initial_rows
        + [row | LATER_INGESTION for row in (unchanged, changed, added)],
    )
    assert collect_without_timestamps(versions.reland_diff(spark, data_dir)) == [
        ("2025-01", 1, 2, 3, 1, 1, 1)
    ]
    # Both versions are counted until the older one is removed: six of seven flights are on time.
    restated = values(versions.kpi_restatement(spark, data_dir))
    assert restated == [(2025, 1, "X1", 7, 3, 85.71, 100, 14.29)]


def test_late_filings_are_detected_across_year_boundary(spark, tmp_path):
    on_time_filings = [
        flight("2024-11-01"),
        flight("2024-11-01", reporting_airline="Y2"),
    ]
    late_filing = flight("2024-11-02", ingest_year="2025", ingest_month="02")
    data_dir = create_data_dir(tmp_path, flights_raw=[*on_time_filings, late_filing])
    assert values(versions.late_filings(spark, data_dir)) == [
        ("2024-11", 2024, 11, 0, 2, 2, 66.67),
        ("2025-02", 2024, 11, 3, 1, 1, 33.33),
    ]


def test_route_queries_return_expected_rows(spark, tmp_path):
    january = [
        flight(flight_number=1, depdelay=30.0, arrdelay=20.0, nasdelay=9.0),
        flight(flight_number=2, depdelay=70.0, arrdelay=40.0, weatherdelay=9.0),
        flight(flight_number=3, dest="CCC", arrdelay=20.0),
        flight(flight_number=4, dest="CCC", arrdelay=15.0),
    ]
    march = [cancelled_flight("2025-03-01"), flight("2025-03-02", dest="DDD")]
    data_dir = create_data_dir(tmp_path, flights_raw=january + march)
    assert values(analytics.top_delay_routes(spark, data_dir)) == [
        (2025, 1, 1, "AAA", "BBB", 2, 60.0, 75.0, "weatherdelay"),
        (2025, 1, 2, "AAA", "CCC", 1, 20.0, 25.0, None),
    ]
    assert values(analytics.route_network_changes(spark, data_dir)) == [
        (2025, 3, "X1", "AAA", "CCC", "dropped", 2),
        (2025, 3, "X1", "AAA", "DDD", "opened", 1),
    ]
    (fit,) = values(analytics.delay_recovery_fit(spark, data_dir))
    assert fit == pytest.approx(("X1", "AAA", "BBB", 2, 0.5, 5.0, 1.0))
