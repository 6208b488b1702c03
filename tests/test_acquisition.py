"""Tests for validating downloads and landing monthly files. The corrupt archives are synthetic."""

import inspect
from datetime import date

import pytest

from skyledger.functions.months import format_month
from skyledger.plans.acquisition import MonthRange, acquire
from skyledger.queries import acquisition
from skyledger.schemas import DOWNLOADS, LANDING_FILES
from skyledger.sources import landing
from skyledger.sources.downloads import MIN_BYTES, validate_downloads
from skyledger.sources.tables import create_local_df, read_table
from tests.builders import (
    archive,
    create_data_dir,
    download_record,
    land,
    local_path,
    month_file_path,
    utc,
    values,
)

RUN_DATE = date(2025, 6, 16)
FULL_MONTH_CSV = "a,é\n" * (MIN_BYTES // 5)
VALID_ARCHIVE = archive({"month.csv": FULL_MONTH_CSV})


def span(months: MonthRange) -> tuple[str, str]:
    return format_month(months.start), format_month(months.end)


@pytest.mark.parametrize(
    ("latest_landed", "expected"),
    [
        (None, ("2025-01", "2025-04")),
        ("2024-11", ("2024-12", "2025-04")),
        ("2024-12", ("2025-01", "2025-04")),
        ("2025-04", ("2025-05", "2025-05")),
    ],
)
def test_due_range_starts_after_latest_landed_month(latest_landed, expected):
    assert span(MonthRange.due(latest_landed, RUN_DATE)) == expected


def test_requested_range_end_defaults_to_run_month():
    assert span(MonthRange.requested("2024-12", None, RUN_DATE)) == (
        "2024-12",
        "2025-06",
    )


@pytest.mark.parametrize(
    ("start", "end"),
    [
        (None, "2025-01"),
        ("2025-1", None),
        ("2025-01", "2025-13"),
        ("2025-03", "2025-02"),
    ],
)
def test_rejects_invalid_month_range(start, end):
    with pytest.raises(ValueError):
        MonthRange.requested(start, end, RUN_DATE)


def test_distinguishes_unpublished_months_from_failures(spark, tmp_path):
    null_csv_fields = (None, None, None)
    cases = [
        (
            {"error_kind": "unreachable"},
            "not_published",
            "unreachable",
            *null_csv_fields,
        ),
        (
            {"error_kind": "timeout", "http_status": None},
            "failed",
            "error",
            *null_csv_fields,
        ),
        ({"http_status": 404}, "not_published", "http", *null_csv_fields),
        ({"http_status": 599}, "not_published", "http", *null_csv_fields),
        ({"http_status": 403}, "failed", "http", *null_csv_fields),
        ({"http_status": None}, "failed", "http", *null_csv_fields),
        ({"payload": None}, "not_published", "zip_too_small", *null_csv_fields),
        (
            {"payload": VALID_ARCHIVE[: MIN_BYTES - 1]},
            "not_published",
            "zip_too_small",
            *null_csv_fields,
        ),
        (
            {"payload": VALID_ARCHIVE[:MIN_BYTES]},
            "not_published",
            "corrupt_zip",
            *null_csv_fields,
        ),
        (
            {"payload": VALID_ARCHIVE.replace(b"\na,", b"\nb,", 1)},
            "not_published",
            "corrupt_zip",
            *null_csv_fields,
        ),
        (
            {"payload": archive({"month.txt": FULL_MONTH_CSV})},
            "failed",
            "no_csv",
            *null_csv_fields,
        ),
        (
            {"payload": archive({"z.csv": "a\n", "a.csv": FULL_MONTH_CSV})},
            *("not_published", "csv_too_small", "z.csv", 2, 1),
        ),
        (
            {
                "payload": archive({"readme": "", "data/M.CSV": FULL_MONTH_CSV}),
                "http_status": 299,
            },
            *("landed", "ok", "data/M.CSV", MIN_BYTES, MIN_BYTES // 5),
        ),
    ]
    downloads = [
        download_record(n, "2025-01", VALID_ARCHIVE) | case[0]
        for n, case in enumerate(cases)
    ]
    outcomes = acquisition.download_outcomes(
        spark, create_data_dir(tmp_path, source_downloads=downloads)
    )
    assert values(outcomes) == [
        (n, "main", "2025-01", *case[1:]) for n, case in enumerate(cases)
    ]


def test_worker_processes_archives_in_small_batches(spark, tmp_path):
    large_archive = archive({"month.csv": FULL_MONTH_CSV * 8})
    downloads = [
        download_record(
            n, "2025-01", large_archive if n == 7 else VALID_ARCHIVE, feed=f"f{n}"
        )
        for n in range(30)
    ]
    data_dir = create_data_dir(tmp_path / "data", source_downloads=downloads)

    def record_batch_size(path, _chunks):
        (caller,) = (
            frame_info
            for frame_info in inspect.stack(0)
            if frame_info.function == "open_archives"
        )
        batch_size = len(caller.frame.f_locals["payloads"])
        (tmp_path / path.rpartition("/")[2]).write_text(str(batch_size))

    validated_df = validate_downloads(
        read_table(spark, data_dir, "source_downloads"), record_batch_size
    )
    assert values(validated_df, "csv_bytes") == [MIN_BYTES] * 29 + [8 * MIN_BYTES]
    batch_sizes = [int(size_file.read_text()) for size_file in tmp_path.glob("*.csv")]
    assert len(batch_sizes) == 30 and max(batch_sizes) <= 5


def test_acquire_lands_latest_valid_downloads_and_logs_all_outcomes(spark, lake):
    land(lake.landing, month_file_path("2025-01"), "")
    land(
        lake.landing,
        "backup/" + month_file_path("2025-03"),
        "a stray file does not count",
    )
    downloads = [
        download_record(1, "2025-01", VALID_ARCHIVE),
        download_record(2, "2025-02", None, http_status=403),
        download_record(3, "2025-02", VALID_ARCHIVE),
        download_record(
            4,
            "2025-02",
            None,
            feed="other",
            http_status=403,
            fetched_at=utc(2025, 12, 2),
        ),
        download_record(5, "2025-02", VALID_ARCHIVE, feed="other"),
        download_record(6, "2025-04", None, http_status=404),
        download_record(7, "2025-05", VALID_ARCHIVE),
    ]
    run = acquire(lake, create_local_df(spark, downloads, DOWNLOADS), RUN_DATE)

    assert run.failed
    assert values(run.outcomes) == [
        (
            "2025-02",
            "main",
            "landed",
            "ok",
            MIN_BYTES,
            month_file_path("2025-02"),
            False,
        ),
        ("2025-02", "other", "failed", "http", None, None, False),
        ("2025-03", None, "not_published", "no_download", None, None, False),
        ("2025-04", "main", "not_published", "http", None, None, False),
    ]
    landing_dir = local_path(lake.landing)
    assert sum(path.is_file() for path in landing_dir.rglob("*")) == 3
    assert (
        landing_dir / month_file_path("2025-02")
    ).read_bytes() == FULL_MONTH_CSV.encode()
    assert values(lake.acquisition_events(), "run_id", "year", "month", "status") == [
        (run.run_id, "2025", "02", "failed"),
        (run.run_id, "2025", "02", "landed"),
        (run.run_id, "2025", "03", "not_published"),
        (run.run_id, "2025", "04", "not_published"),
    ]


def test_reprocessing_overwrites_file_only_with_valid_download(spark, lake):
    months = ["2025-01", "2025-02"]
    for month in months:
        land(lake.landing, month_file_path(month), "old")
    downloads = [
        download_record(1, "2025-01", VALID_ARCHIVE),
        download_record(2, "2025-02", VALID_ARCHIVE[:MIN_BYTES]),
    ]
    reprocess_range = MonthRange.requested(*months, RUN_DATE)
    run = acquire(
        lake, create_local_df(spark, downloads, DOWNLOADS), RUN_DATE, reprocess_range
    )

    assert not run.failed
    assert values(run.outcomes, "month_key", "replaced") == [
        ("2025-01", True),
        ("2025-02", False),
    ]
    contents = [
        (local_path(lake.landing) / month_file_path(month)).read_text("utf-8")
        for month in months
    ]
    assert contents == [FULL_MONTH_CSV, "old"]


def test_acquisition_queries_start_from_recorded_landing_files(spark, tmp_path):
    landing_file = {
        "path": month_file_path("2025-03"),
        "modified_at": utc(2025, 5, 1),
        "content": "",
    }
    downloads = [
        download_record(1, "2025-03", VALID_ARCHIVE),
        download_record(2, "2025-04", VALID_ARCHIVE),
    ]
    data_dir = create_data_dir(
        tmp_path, landing_files=[landing_file], source_downloads=downloads
    )

    incremental_df = acquisition.acquire_incremental(spark, data_dir, RUN_DATE)
    assert values(incremental_df, "month_key", "status") == [("2025-04", "landed")]
    reprocessed_df = acquisition.acquire_reprocess(
        spark, data_dir, "2025-03", "2025-04", RUN_DATE
    )
    assert values(reprocessed_df, "month_key", "replaced") == [
        ("2025-03", True),
        ("2025-04", False),
    ]


def test_write_files_rejects_path_traversal(spark, lake):
    files = create_local_df(
        spark, [{"path": "../escaped.csv", "content": ""}], LANDING_FILES
    )
    with pytest.raises(Exception, match="leads out of the landing folder"):
        landing.write_files(files, lake.landing)
    assert not (local_path(lake.root) / "escaped.csv").exists()
