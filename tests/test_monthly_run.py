"""Test the scheduled monthly run and the data lake CLI commands."""

from datetime import date

import pytest

from skyledger.cli import main
from skyledger.gold.catalog import SHARED_STEPS, STANDARD_TABLES
from skyledger.plans.monthly_run import run_month
from skyledger.queries import acquisition
from skyledger.schemas import DOWNLOADS, STEWARD_RULES
from skyledger.sources.tables import create_local_df
from skyledger.streaming.silver import Silver
from tests.builders import (
    archive,
    csv_text,
    create_data_dir,
    download_record,
    flight,
    land,
    month_file_path,
    utc,
    values,
    write_parquet,
)

RUN_DATE = date(2025, 4, 16)
FLIGHTS_PER_MONTH = 4_000


def make_monthly_download(download_id: int, month: str) -> dict:
    """Build a download record with `FLIGHTS_PER_MONTH` valid flights and one invalid flight."""
    flights = [flight(f"{month}-15", flight_number=n) for n in range(FLIGHTS_PER_MONTH)]
    text = csv_text([*flights, flight(f"{month}-15", distance=0.0)])
    return download_record(download_id, month, archive({"flights.csv": text}))


def get_report_metrics(lake) -> dict[str, str]:
    return dict(values(lake.run_reports(), "metric", "value"))


@pytest.fixture
def command(lake, tmp_path):
    path_args = ["--lake", lake.root, "--definitions", str(tmp_path / "definitions")]
    return lambda *args: main(
        [*path_args, "--run-date", str(RUN_DATE), *map(str, args)]
    )


def test_retry_reuses_files_landed_by_failed_attempt(spark, tmp_path):
    downloads = [
        download_record(1, "2025-01", None, http_status=403),
        make_monthly_download(2, "2025-02"),
    ]
    data_dir = create_data_dir(tmp_path, source_downloads=downloads)
    # The first attempt logs January and February; the second finds March unpublished.
    assert dict(values(acquisition.monthly_run(spark, data_dir, RUN_DATE))) == {
        "acquisition_events": 3,
        "bronze": FLIGHTS_PER_MONTH + 1,
        "silver_clean": FLIGHTS_PER_MONTH,
        "silver_rejected": 1,
        **dict.fromkeys(STANDARD_TABLES, 1),
        "airport_daily_ops": 2,
        "delay_cause_analysis": 0,
        "cancellation_analysis": 0,
    }


def test_reprocess_restates_months_with_inserts_or_only_deletes(spark, tmp_path):
    csv_by_path = {
        month_file_path("2025-02"): csv_text(
            [flight("2025-02-01"), flight("2024-12-31")]
        ),
        month_file_path("2025-02", "other"): csv_text(
            [flight("2025-02-02", arrdelay=16.0)]
        ),
        month_file_path("2025-03"): csv_text([flight("2025-03-01")]),
    }
    files = [
        {"path": p, "modified_at": utc(2025, 4, 1), "content": c}
        for p, c in csv_by_path.items()
    ]
    downloads = [
        make_monthly_download(1, "2025-02"),
        download_record(2, "2025-03", None, http_status=403),
    ]
    data_dir = create_data_dir(
        tmp_path, landing_files=files, source_downloads=downloads
    )
    assert values(acquisition.reprocess_run(spark, data_dir)) == [
        (2024, 12, "X1", 1, None, 100.0, None, None, None, 1, None),
        (2025, 2, "X1", 2, FLIGHTS_PER_MONTH + 1, 50.0, 99.98, -50.0, None, 1, 1),
        (2025, 3, "X1", 1, 1, 100.0, 100.0, 50.0, 0.02, 1, 1),
    ]


def test_persistent_download_failure_skips_update_but_reports_and_alerts(
    lake, tmp_path, command
):
    downloads_path = tmp_path / "downloads.parquet"
    write_parquet(
        downloads_path,
        [download_record(1, "2025-02", None, http_status=403)],
        DOWNLOADS,
    )
    assert command("alert") == 0
    assert command("run", downloads_path) == 1
    assert len(set(values(lake.acquisition_events(), "run_id"))) == 3
    assert lake.flow_events().isEmpty()
    assert get_report_metrics(lake)["Overall status"] == "FAIL"
    assert command("alert", "--threshold", "ERROR") == 1


def test_failed_update_writes_report_before_raising(spark, lake, stopped_at):
    downloads = create_local_df(spark, [make_monthly_download(1, "2025-01")], DOWNLOADS)
    with stopped_at(Silver, "catch_up"):
        run_month(lake, downloads, RUN_DATE)
    report = get_report_metrics(lake)
    assert (report["Overall status"], report["Flow errors"]) == ("FAIL", "2")
    assert report["Bronze − Silver"] == "4,001"


def test_cli_runs_pipeline_end_to_end(lake, tmp_path, command, capsys):
    downloads_path = tmp_path / "downloads.parquet"
    rules_path = tmp_path / "rules.parquet"
    write_parquet(
        downloads_path,
        [make_monthly_download(1, "2025-01"), make_monthly_download(2, "2025-02")],
        DOWNLOADS,
    )
    rule = {
        "rule_code": "S1",
        "rule_name": "High number",
        "predicate": "flight_number >= 617",
    }
    write_parquet(rules_path, [rule], STEWARD_RULES)

    assert (
        command("acquire", downloads_path)
        == command("update")
        == command("update")
        == 0
    )
    assert command("report") == command("alert") == 0
    assert get_report_metrics(lake)["Overall status"] == "OK"

    assert (
        command("acquire", downloads_path, "--again-from", "2025-02")
        == command("update")
        == 0
    )
    assert command("drop-superseded") == command("adopt-rules", rules_path) == 0
    assert command("reconcile") == 1
    assert command("reprocess", downloads_path, "--again-from", "2025-01") == 0
    assert command("reconcile") == command("compact") == command("obsolete") == 0
    capsys.readouterr()
    assert command("sql", "SELECT sum(total_flights) FROM monthly_trend") == 0
    assert "|1234 " in capsys.readouterr().out


def test_quarantine_records_malformed_values_from_landing_files(
    spark, lake, tmp_path, command
):
    land(lake.landing, "loose.csv", csv_text([flight(), flight(distance="far")]))
    assert command("quarantine", tmp_path / "findings") == 0
    findings = spark.read.parquet(str(tmp_path / "findings"))
    assert values(findings) == [("loose.csv", 3, "bad_value", "distance", "far")]


def test_export_definitions_preserves_edited_files(tmp_path, command):
    definitions_dir = tmp_path / "definitions"
    (definitions_dir / "monthly_trend.sql").write_text("edited")
    assert command("export-definitions", definitions_dir) == 0
    assert {path.stem for path in definitions_dir.iterdir()} == {
        *STANDARD_TABLES,
        *SHARED_STEPS,
    }
    assert (definitions_dir / "monthly_trend.sql").read_text() == "edited"


def test_range_without_start_month_raises_usage_error(command, capsys):
    with pytest.raises(SystemExit):
        command("acquire", "downloads", "--again-to", "2025-02")
    assert "needs a start month" in capsys.readouterr().err
