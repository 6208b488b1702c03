"""Test monthly data quality thresholds and the report's handling of unreadable tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql.functions import udf

from skyledger.operators import completeness, coverage, quality, rules, volume
from skyledger.plans import report_sections as sections
from skyledger.plans.report import ReportSources, build_report, write_report
from skyledger.schemas import ACQUISITION_EVENTS, FLOW_EVENTS
from skyledger.sources.tables import create_local_df
from tests.builders import bronze_rows, flight, utc, values


def make_month_flights(month: str, num_clean: int, num_rejected: int = 0) -> list[dict]:
    return [flight(f"{month}-01")] * num_clean + [
        flight(f"{month}-01", distance=0.0)
    ] * num_rejected


def unreadable(*_):
    raise OSError("the disk is gone " * 50)


def test_rejection_rate_and_drift_thresholds_are_exclusive(spark):
    rows = (
        make_month_flights("2024-11", 96, 4)
        + make_month_flights("2024-12", 95, 5)
        + make_month_flights("2025-02", 120, 7)
    )
    scored = rules.score(bronze_rows(spark, rows))
    rates = values(quality.rejection_rate(scored), "rejection_pct", "severity")
    assert rates == [(4.0, "INFO"), (5.0, "INFO"), (5.51, "ERROR")]
    drifts = values(quality.rejection_drift(scored), "drift_pp", "severity")
    assert drifts == [(None, "INFO"), (1.0, "INFO"), (1.01, "WARN")]


def test_volume_anomaly_thresholds_are_inclusive(spark):
    def get_severity(flight_count: int) -> str:
        clean = bronze_rows(
            spark,
            make_month_flights("2024-12", 100)
            + make_month_flights("2025-01", flight_count),
        )
        anomalies = volume.volume_anomaly(volume.airline_headlines(clean))
        return anomalies.filter("year = 2025").first().severity

    actual = [get_severity(flight_count) for flight_count in (71, 70, 139, 140)]
    assert actual == ["INFO", "WARN", "WARN", "ERROR"]


def test_coverage_lists_first_twelve_gaps_with_correct_december_year(spark):
    bronze = bronze_rows(
        spark, make_month_flights("2023-10", 1) + make_month_flights("2024-12", 1)
    )
    gaps = ", ".join(
        ["2023-11", "2023-12", *(f"2024-{month:02d}" for month in range(1, 11))]
    )
    assert values(sections.coverage_section(bronze, date(2025, 4, 16))) == [
        (0, "INFO", "Month range", "2023-10 → 2024-12", "2 months present"),
        (1, "WARN", "Gaps inside range", "13", gaps),
        (
            2,
            "WARN",
            "Freshness",
            "2 month(s) behind",
            "latest present 2024-12, expected 2025-02",
        ),
    ]


def test_reconciliation_flags_missing_and_extra_silver_rows(spark):
    january, february, march = (
        make_month_flights(f"2025-0{month}", month) for month in (1, 2, 3)
    )
    layers = [bronze_rows(spark, rows) for rows in (january + february, january, march)]
    assert values(
        coverage.reconcile_layers(*layers), "load_month", "difference", "severity"
    ) == [
        ("2025-01", 0, "INFO"),
        ("2025-02", 2, "ERROR"),
        ("2025-03", -3, "ERROR"),
        ("all", -1, "ERROR"),
    ]


def test_gold_tables_are_checked_independently(spark):
    tables = {
        "current": make_month_flights("2025-02", 1),
        "stale": make_month_flights("2024-12", 1),
        "empty": [],
    }

    def read_table(name):
        return bronze_rows(spark, tables[name]) if name in tables else unreadable()

    lines = values(
        sections.gold_section(read_table, ["broken", *tables], read_table("current"))
    )
    assert lines[0][:4] == (0, "WARN", "broken", "unreadable")
    assert lines[1:] == [
        (1, "INFO", "current", "1 rows", "through 2025-02"),
        (2, "WARN", "stale", "1 rows", "lags Silver by 2 month(s)"),
        (3, "WARN", "empty", "0 rows", "EMPTY"),
    ]


def test_failed_section_emits_one_line_and_preserves_previous_reports(lake):
    sources = replace(ReportSources.of(lake), flow_events=unreadable)
    write_report(sources, lake.run_reports_path, utc(2025, 3, 16))
    report = write_report(sources, lake.run_reports_path, utc(2025, 4, 16))
    lines = report.orderBy("seq").collect()

    assert [line.seq for line in lines] == list(range(len(lines)))
    assert len({line.section for line in lines}) == 8
    assert {line.run_id for line in lines} == {"2025-04-16T00:00:00+00:00"}
    (failure,) = (line for line in lines if line.section == "6. Pipeline")
    assert (failure.metric, failure.severity, len(failure.detail)) == (
        "SECTION FAILED",
        "WARN",
        400,
    )
    counts = [line.value for line in lines if line.section == "4. Reconciliation"]
    assert counts == ["0", "0", "0", "0", "unavailable"]
    assert lake.run_reports().count() == 2 * len(lines)


def with_read_counter(df):
    """Return an instrumented `df` and an accumulator that counts the rows Spark reads from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row() -> bool:
        rows_read.add(1)
        return True

    return df.filter(count_row.asNondeterministic()()), rows_read


def build_test_report(lake, **source_overrides):
    sources = replace(ReportSources.of(lake), **source_overrides)
    return build_report(sources, utc(2025, 5, 16), date(2025, 5, 16))


def test_report_scans_bronze_and_each_event_log_once(spark, lake):
    flights = make_month_flights("2025-01", 3) + [
        flight("2025-03-01", year=None, month=None, origin=None)
    ]
    events_without_id = [{"event_time": utc(2025, 5, 1)}]
    bronze, bronze_reads = with_read_counter(bronze_rows(spark, flights))
    flows, flow_reads = with_read_counter(
        create_local_df(spark, events_without_id, FLOW_EVENTS)
    )
    runs, run_reads = with_read_counter(
        create_local_df(spark, events_without_id, ACQUISITION_EVENTS)
    )
    report = build_test_report(
        lake,
        bronze=lambda: bronze,
        flow_events=lambda: flows,
        acquisition_events=lambda: runs,
    )

    metrics = dict(values(report, "metric", "value"))
    assert (metrics["Bronze rows"], metrics["Bronze − Silver"]) == ("4", "4")
    assert (metrics["Month range"], metrics["Gaps inside range"]) == (
        "2025-01 → 2025-03",
        "1",
    )
    assert (metrics["Pipeline update"], metrics["Acquisition run"]) == ("—", "—")
    assert (bronze_reads.value, flow_reads.value, run_reads.value) == (
        len(flights),
        1,
        1,
    )


def test_unreadable_bronze_fails_only_dependent_sections(lake):
    failures = build_test_report(lake, bronze=unreadable).filter(
        "metric = 'SECTION FAILED'"
    )
    actual = values(failures.filter("value = 'OSError'"), "section")
    assert actual == ["3. Coverage", "4. Reconciliation"]


def test_day_coverage_flags_file_ending_before_month_end(spark):
    rows = [
        *(flight(f"2024-02-{day}", source_file="whole") for day in ("01", "29", "29")),
        *(flight(f"2024-02-{day}", source_file="cut") for day in ("01", "28")),
        flight("2024-01-31", source_file="cut", ingest_month="02"),
    ]
    file_coverage = completeness.day_coverage(bronze_rows(spark, rows))
    actual = values(
        file_coverage, "source_file", "days_missing", "last_day", "ends_early"
    )
    assert actual == [("cut", 27, 28, True), ("whole", 27, 29, False)]
