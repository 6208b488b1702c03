"""Test gold table definitions and refreshes."""

from graphlib import CycleError

import pytest
from pyspark.sql import DataFrameWriter

from skyledger.gold import audit
from skyledger.gold.catalog import STANDARD_TABLES, Catalog
from skyledger.gold.store import Gold
from skyledger.queries.common import read_clean
from skyledger.session import unless_configured
from skyledger.sources import storage
from tests.builders import (
    bronze_rows,
    cancelled_flight,
    create_data_dir,
    flight,
    land,
    local_path,
    list_parquet_files,
    values,
)
from tests.comparison import assert_same_rows


def compute_gold_table(spark, name, flights):
    return Catalog.standard().compute(name, bronze_rows(spark, flights))


def test_airline_monthly_kpi_matches_hand_calculated_values(spark):
    flights = [
        flight(arrdelay=delay) for delay in (0.0, 15.0, 16.0, 120.0, 121.0, None)
    ]
    flights += [flight(arrdelay=300.0, diverted=1.0), cancelled_flight()]
    (row,) = compute_gold_table(spark, "airline_monthly_kpi", flights).collect()

    assert (row.total_flights, row.operated_flights, row.on_time_flights) == (8, 6, 2)
    assert (row.on_time_pct, row.cancellation_rate, row.completion_factor) == (
        33.33,
        12.5,
        75.0,
    )
    # The diverted flight is included in the mean but excluded from the percentiles.
    assert (row.avg_arr_delay_min, row.p50_arr_delay_min, row.p90_arr_delay_min) == (
        95.33,
        16,
        121,
    )
    assert (row.otp_short_haul, row.otp_long_haul, row.total_miles_flown) == (
        33.33,
        None,
        2800,
    )


def test_rounds_half_away_from_zero(spark):
    flights = [flight(depdelay=201.0, arrdelay=-29.0)] + [flight(depdelay=0.0)] * 199
    kpis = compute_gold_table(spark, "airline_monthly_kpi", flights)
    assert values(kpis, "avg_dep_delay_min", "avg_arr_delay_min") == [(1.01, -0.15)]


def test_city_name_variants_split_route_rows_but_share_top_carrier(spark):
    flights = [
        flight(),
        flight(),
        flight(reporting_airline="Y2"),
        flight(origincityname=None),
    ]
    routes = compute_gold_table(spark, "route_summary", flights)
    actual = values(routes, "origin_city", "num_carriers", "top_carrier_market_share")
    assert actual == [("AAA", 1, 300.0), ("Alder, AL", 2, 100.0)]


def test_route_and_per_airline_percentiles_are_computed_separately(spark):
    flights = [flight(arrdelay=float(delay)) for delay in range(1, 20)]
    flights += [flight(reporting_airline="Y2", arrdelay=90.0)]
    flights += [flight(reporting_airline=None, arrdelay=None)] * 2
    airline_kpis = compute_gold_table(spark, "route_monthly_kpi", flights)
    actual = values(airline_kpis, "reporting_airline", "p90_arr_delay_min")
    assert actual == [(None, None), ("X1", 18.0), ("Y2", 90.0)]
    route_summary = compute_gold_table(spark, "route_summary", flights)
    actual = values(
        route_summary,
        "total_flights",
        "num_carriers",
        "avg_arr_delay_min",
        "p90_arr_delay_min",
    )
    assert actual == [(22, 3, 14.0, 18.0)]


def test_shared_scan_tables_handle_nulls_and_duplicates_consistently(spark):
    flights = [flight(arrdelay=30.0, carrierdelay=20.0, nasdelay=10.0)] * 2 + [
        flight(arrdelay=16.0, deptimeblk=None, carrierdelay=0.0),
        flight(arrdelay=15.0, cancellationcode="B"),
        flight(arrdelay=None),
        flight(arrdelay=45.0, diverted=None, carrierdelay=45.0),
        flight(arrdelay=99.0, cancelled=None),
        cancelled_flight(cancellationcode=None),
        cancelled_flight(year=None, deptimeblk=""),
    ]
    (causes,) = compute_gold_table(spark, "delay_cause_analysis", flights).collect()
    assert (causes.total_delayed_flights, causes.flights_carrier_delay) == (3, 2)
    assert (causes.avg_carrier_delay_min, causes.controllable_delay_pct) == (
        13.33,
        66.67,
    )
    assert (causes.avg_weather_delay_min, causes.total_weather_delay_min) == (None, 0)

    (block,) = compute_gold_table(spark, "time_block_performance", flights).collect()
    assert (block.total_flights, block.operated_flights, block.on_time_pct) == (
        7,
        4,
        25.0,
    )
    assert (block.avg_arr_delay_min, block.cancellation_rate) == (30.0, 14.29)

    cancellations = compute_gold_table(spark, "cancellation_analysis", flights)
    actual = values(
        cancellations, "cancellation_code", "cancelled_flights", "airline_total_flights"
    )
    assert actual == [(None, 1, 8)]


def test_stages_follow_dependency_order():
    catalog = Catalog(
        {"a": "FROM {b} JOIN {c}", "b": "FROM {c}", "c": "FROM {flights_clean}"}
    )
    assert list(catalog.stages()) == [("c",), ("b",), ("a",)]


@pytest.mark.parametrize(
    ("sql", "error"),
    [
        ({"a": "FROM {b}", "b": "FROM {a}"}, CycleError),
        ({"a": "FROM {nowhere}"}, ValueError),
        ({"..": "FROM {flights_clean}"}, ValueError),
        ({"": "FROM {flights_clean}"}, ValueError),
    ],
)
def test_invalid_definitions_are_rejected(sql, error):
    with pytest.raises(error):
        list(Catalog(sql).stages())


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_failed_refresh_leaves_table_unchanged(spark, tmp_path, stopped_at, adaptive):
    def refresh_with(metric_expr: str) -> None:
        sql = f"SELECT year, month, {metric_expr} AS figure FROM {{flights_clean}}"
        Catalog({"figures": sql}).save(spark, str(tmp_path / "definitions"))
        with unless_configured(spark, {"spark.sql.adaptive.enabled": adaptive}):
            gold.refresh(bronze_rows(spark, [flight()]).repartition(2))

    gold = Gold(spark, str(tmp_path / "gold"), str(tmp_path / "definitions"))
    refresh_with("distance")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        refresh_with("distance / arrdelay")
    with stopped_at(storage, "write_note"):
        refresh_with("2 * distance")
    assert values(gold.read("figures")) == [(2025, 1, 400.0)]
    assert values(spark.read.parquet(*gold.obsolete_folders())) == [(2025, 1, 800.0)]


def test_refresh_preserves_unmanaged_files(spark, lake):
    land(lake.root, "gold/airline_monthly_kpi/precious", "kept")
    lake.gold.refresh(bronze_rows(spark, [flight()]))
    assert values(lake.gold.read("airline_monthly_kpi"), "total_flights") == [1]
    assert (
        local_path(lake.root) / "gold/airline_monthly_kpi/precious"
    ).read_text() == "kept"


def test_shared_step_is_computed_once_and_not_published_as_table(spark, tmp_path):
    step_sql = (
        "-- shared step\nSELECT year, month, uuid() AS token FROM {flights_clean}"
    )
    downstream_sql = "SELECT * FROM {step}"
    Catalog({"step": step_sql, "a": downstream_sql, "b": downstream_sql}).save(
        spark, str(tmp_path / "definitions")
    )
    gold = Gold(spark, str(tmp_path / "gold"), str(tmp_path / "definitions"))
    gold.refresh(bronze_rows(spark, [flight()]))
    assert values(gold.read("a")) == values(gold.read("b"))
    assert gold.catalog().names == ["a", "b"] and not gold.has("step")


def test_refresh_scans_flights_four_times_and_writes_only_aggregates(
    spark, tmp_path, monkeypatch
):
    flights = [flight(arrdelay=float(delay)) for delay in range(100)]
    clean = read_clean(spark, create_data_dir(tmp_path / "data", flights_raw=flights))
    original_write = DataFrameWriter.parquet
    scan_output_paths = []

    def record_write(writer, path):
        if set(clean.inputFiles()) & set(writer._df.inputFiles()):
            scan_output_paths.append(path)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    Gold(spark, str(tmp_path / "gold")).refresh(clean)
    assert sorted(spark.read.parquet(path).count() for path in scan_output_paths) == [
        1,
        1,
        2,
        2,
    ]


def test_incremental_refresh_matches_full_refresh(spark, tmp_path):
    def make_flights(day: str, **overrides) -> list[dict]:
        return [
            flight(day, arrdelay=30.0, **overrides),
            cancelled_flight(day, **overrides),
        ]

    def list_february_files() -> set:
        return {
            path
            for path in list_parquet_files(str(tmp_path))
            if path.parent.name == "month=2"
        }

    gold = Gold(spark, str(tmp_path))
    initial_rows = (
        make_flights("2024-12-31")
        + make_flights("2025-02-01")
        + make_flights("2025-03-01", year=None)
    )
    gold.refresh(bronze_rows(spark, initial_rows))
    february_files = list_february_files()

    new_rows = (
        make_flights("2024-12-30")
        + make_flights("2025-03-02")
        + make_flights("2025-03-03", year=None)
    )
    clean = bronze_rows(spark, initial_rows + new_rows)
    mismatches = audit.reconcile(gold, clean).filter("severity = 'ERROR'")
    affected_months = set(values(mismatches, "year", "month"))
    assert affected_months == {(2024, 12), (2025, 3), (None, 3)}

    gold.refresh(clean, affected_months)
    assert len(february_files) == 7 and list_february_files() == february_files
    for name in STANDARD_TABLES:
        assert_same_rows(gold.read(name), Catalog.standard().compute(name, clean))
