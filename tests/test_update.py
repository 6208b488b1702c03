"""End-to-end tests for data lake updates and maintenance."""

import pytest
from pyspark.errors import AnalysisException

from skyledger.gold.store import Gold
from skyledger.operators import flow_log
from skyledger.plans import maintenance
from skyledger.plans.update import run_update, update_bronze, update_silver
from skyledger.sources import landing, sinks
from skyledger.sources.tally import BatchCountStore
from tests.builders import (
    csv_text,
    flight,
    land,
    month_file_path,
    list_parquet_files,
    values,
)


def land_flights(lake, month: str, *days: str) -> None:
    land(lake.landing, month_file_path(month), csv_text(map(flight, days)))


def get_refresh_techniques(lake, update_id: str) -> list[str]:
    """Return the techniques an update used to refresh the scorecard and trend tables."""
    plans_df = flow_log.planning_techniques(lake.flow_events())
    flow_techniques = values(
        plans_df.filter(plans_df.update_id == update_id), "flow", "technique"
    )
    return [technique for _, technique in flow_techniques]


def get_monthly_trend(lake, column: str = "total_flights") -> dict:
    return dict(values(lake.gold.read("monthly_trend"), "month", column))


def test_update_recomputes_only_what_changed(lake, tmp_path, stopped_at):
    land_flights(lake, "2025-01", "2025-01-05")
    assert get_refresh_techniques(lake, run_update(lake)) == ["COMPLETE_RECOMPUTE"] * 2
    assert get_refresh_techniques(lake, run_update(lake)) == ["NO_CHANGE"] * 2

    land_flights(lake, "2025-02", "2025-02-05", "2025-01-31")
    with stopped_at(Gold, "refresh"):
        run_update(lake)
    assert get_refresh_techniques(lake, run_update(lake)) == [
        "PARTITION_OVERWRITE",
        "REBUILT_FROM_GOLD",
    ]
    assert get_monthly_trend(lake) == {1: 2, 2: 1}

    sql_path = tmp_path / "definitions" / "airline_monthly_kpi.sql"
    sql_path.write_text(
        sql_path.read_text().replace("if(arrdelay <= 15", "if(arrdelay < 0")
    )
    assert get_refresh_techniques(lake, run_update(lake)) == ["COMPLETE_RECOMPUTE"] * 2
    assert get_monthly_trend(lake, "on_time_pct") == {1: 0, 2: 0}


def test_failed_flow_is_logged_and_independent_tables_are_written(lake, tmp_path):
    (tmp_path / "definitions" / "gates.sql").write_text(
        "SELECT gate FROM {flights_clean}"
    )
    land_flights(lake, "2025-01", "2025-01-05")
    with pytest.raises(AnalysisException):
        run_update(lake)
    assert values(flow_log.flow_errors(lake.flow_events()), "flow_name") == [
        "lake.gold.gates"
    ]
    assert lake.gold.has("airline_monthly_kpi")


def test_dropping_superseded_versions_propagates_to_gold_after_interruption(
    lake, stopped_at
):
    land_flights(lake, "2025-01", "2025-01-05", "2025-01-06", "2024-12-31")
    land_flights(lake, "2025-02", "2025-02-05")
    run_update(lake)
    land_flights(lake, "2025-01", "2025-01-05")
    run_update(lake)
    assert get_monthly_trend(lake) == {12: 1, 1: 3, 2: 1}
    february_files = list_parquet_files(f"{lake.bronze.path}/load_month=2025-02")

    with stopped_at(sinks, "replace_partitions"):
        maintenance.drop_superseded_versions(lake)
    land_flights(lake, "2025-03", "2025-03-05")
    run_update(lake)

    assert get_monthly_trend(lake) == {1: 1, 2: 1, 3: 1}
    assert (
        february_files
        and list_parquet_files(f"{lake.bronze.path}/load_month=2025-02")
        == february_files
    )
    assert values(maintenance.drop_superseded_versions(lake), "superseded_rows") == [
        0,
        0,
        0,
    ]
    assert lake.silver.scored().count() == lake.bronze.read().count() == 3


def test_dropping_replaced_files_preserves_other_feeds_in_same_month(lake):
    for feed, number in [("main", 1), ("other", 2), ("main", 3)]:
        land(
            lake.landing,
            month_file_path("2025-01", feed),
            csv_text([flight(flight_number=number)]),
        )
        lake.bronze.load(lake.landing)
    dropped_df = maintenance.drop_replaced_files(lake)
    assert values(dropped_df, "source_file", "row_count") == [
        (month_file_path("2025-01"), 1)
    ]
    assert values(lake.bronze.read(), "flight_number") == [2, 3]
    assert values(lake.silver.clean(), "flight_number") == [2, 3]


def test_next_update_logs_silver_rows_written_before_interruption(lake, stopped_at):
    land_flights(lake, "2025-01", "2025-01-05", "2025-01-06")
    lake.bronze.load(lake.landing)
    with stopped_at(BatchCountStore, "close"):
        run_update(lake, [update_silver])
    land_flights(lake, "2025-02", "2025-02-05")
    run_update(lake, [update_bronze, update_silver])
    metrics_df = flow_log.flow_metrics(lake.flow_events()).filter(
        "flow_name LIKE '%clean'"
    )
    assert values(metrics_df, "rows_out") == [0, 3]


def test_compaction_merges_small_files_and_preserves_all_rows(lake):
    for number in range(2):
        land(
            lake.landing, month_file_path("2025-01", f"f{number}"), csv_text([flight()])
        )
        lake.bronze.load(lake.landing)
    assert values(maintenance.compact_bronze(lake, min_files=2), "files") == [2]
    assert len(list_parquet_files(lake.bronze.path)) == 1
    assert lake.bronze.read().count() == lake.silver.clean().count() == 2


def test_quarantine_does_not_overwrite_existing_directory(spark, lake, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        maintenance.quarantine_malformed_records(
            landing.read_chunks(spark, lake.landing), str(tmp_path)
        )
    assert (tmp_path / "precious").read_text() == "kept"
