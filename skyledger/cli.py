"""Command-line interface for running data lake jobs from a scheduler or a shell.

Commands exit with status 1 if the result needs attention, and 0 otherwise.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from skyledger.functions.severity import ERROR, SEVERITIES
from skyledger.gold import audit
from skyledger.gold.catalog import Catalog
from skyledger.operators import alerts
from skyledger.plans import maintenance
from skyledger.plans.acquisition import MonthRange, acquire
from skyledger.plans.lake import Lake
from skyledger.plans.monthly_run import run_month
from skyledger.plans.report import ReportSources, write_report
from skyledger.plans.update import run_update
from skyledger.schemas import DOWNLOADS, STEWARD_RULES
from skyledger.session import build_session
from skyledger.sources import landing, storage
from skyledger.sources.downloads import MIN_BYTES
from skyledger.sources.scratch import materialize_counted

Options = argparse.Namespace


def _show(df: DataFrame, options: Options) -> None:
    df.show(options.show, truncate=False)


def _show_report(report: DataFrame, options: Options) -> None:
    _show(
        report.orderBy("seq").select(
            "section", "severity", "metric", "value", "detail"
        ),
        options,
    )


def _read_downloads(lake: Lake, options: Options) -> DataFrame:
    return lake.spark.read.schema(DOWNLOADS).parquet(options.downloads)


def _run(lake: Lake, options: Options) -> bool:
    """Land the months that are due, update all layers and append the run report."""
    downloads = _read_downloads(lake, options)
    run = run_month(lake, downloads, options.run_date, options.again, options.min_bytes)
    _show_report(run.report, options)
    return run.update_id is None


def _acquire(lake: Lake, options: Options) -> bool:
    """Land the staged downloads for the months that are due."""
    downloads = _read_downloads(lake, options)
    run = acquire(lake, downloads, options.run_date, options.again, options.min_bytes)
    _show(run.outcomes.orderBy("month_key", "feed"), options)
    return run.failed


def _reprocess(lake: Lake, options: Options) -> bool:
    """Re-ingest a range of months, drop the superseded data, and restate silver and gold."""
    downloads = _read_downloads(lake, options)
    months = options.again
    run = maintenance.reprocess_months(
        lake, downloads, months, options.run_date, options.min_bytes
    )
    _show(run.outcomes.orderBy("month_key", "feed"), options)
    return run.failed


def _update(lake: Lake, _options: Options) -> None:
    """Process new files through bronze, silver and gold."""
    print(f"update {run_update(lake)} has completed")


def _report(lake: Lake, options: Options) -> None:
    """Run the lake's health checks and append the run report."""
    sources = ReportSources.of(lake)
    _show_report(
        write_report(sources, lake.run_reports_path, run_date=options.run_date), options
    )


def _alert(lake: Lake, options: Options) -> bool:
    """Show the latest report, and exit with status 1 if it reaches the severity threshold."""
    reports = lake.run_reports()
    _show(alerts.alert_message(reports), options)
    threshold_rank = SEVERITIES.index(options.threshold) + 1
    return (
        alerts.alert_condition(reports, threshold_rank)
        .filter("configured")
        .first()
        .fires
    )


def _reconcile(lake: Lake, options: Options) -> bool:
    """Show months where gold and silver flight counts differ, and exit with status 1 if any do."""
    reconciliation = audit.reconcile(lake.gold, lake.silver.clean())
    mismatches, count = materialize_counted(
        reconciliation.filter(reconciliation.severity == ERROR)
    )
    _show(mismatches.orderBy("year", "month", "table_name"), options)
    return count > 0


def _compact(lake: Lake, options: Options) -> None:
    """Compact the bronze months that have many small files, and rebuild silver."""
    _show(maintenance.compact_bronze(lake).orderBy("load_month"), options)


def _list_obsolete(lake: Lake, _options: Options) -> None:
    """List the silver and gold folders superseded by later writes. Nothing is deleted."""
    for folder in lake.silver.obsolete_folders() + lake.gold.obsolete_folders():
        print(folder)


def _drop_superseded(lake: Lake, options: Options) -> None:
    """Keep only the latest version of each month in bronze, and rebuild silver."""
    if options.per_file:
        dropped = maintenance.drop_replaced_files(lake)
    else:
        dropped = maintenance.drop_superseded_versions(lake).filter("versions > 1")
    _show(dropped.orderBy("load_month"), options)


def _quarantine(lake: Lake, options: Options) -> None:
    """Write landed values and lines that fail schema validation to a new quarantine table."""
    chunks = landing.read_chunks(lake.spark, lake.landing)
    findings = maintenance.quarantine_malformed_records(chunks, options.table)
    _show(findings.groupBy("problem", "column_name").count(), options)


def _adopt_rules(lake: Lake, options: Options) -> None:
    """Add the valid rules from a data steward rules table and rebuild silver."""
    rules = lake.spark.read.schema(STEWARD_RULES).parquet(options.rules)
    bronze = lake.bronze
    for rule in maintenance.apply_steward_rules(
        lake.silver, rules, bronze.read(), bronze.stream()
    ):
        print(f"adopted {rule.name}")


def _export_definitions(lake: Lake, options: Options) -> None:
    """Export the standard gold definitions to a folder without overwriting existing files."""
    existing = storage.list_folder(storage.qualify_path(lake.spark, options.folder))
    standard = Catalog.standard(lake.packaged_tables).sql
    missing = {
        name: sql for name, sql in standard.items() if f"{name}.sql" not in existing
    }
    Catalog(missing).save(lake.spark, options.folder)


def _sql(lake: Lake, options: Options) -> None:
    """Run a Spark SQL query on the lake's tables."""
    lake.create_views()
    _show(lake.spark.sql(options.query), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("skyledger", description=__doc__)
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument("--landing", help="folder of CSV files (default: LAKE/landing)")
    parser.add_argument(
        "--definitions", help="folder of gold SQL files (default: the standard)"
    )
    layout_group = parser.add_mutually_exclusive_group()
    layout_group.add_argument(
        "--by-header",
        action="store_true",
        help="take each file's fields from its own header, and keep further columns",
    )
    layout_group.add_argument(
        "--file-columns",
        type=lambda text: text.split(","),
        help="the CSV fields in order, separated by commas (default: the filing columns)",
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="the day as of which months are due (default: today)",
    )
    parser.add_argument("--master", help="Spark master (default: that of spark-submit)")
    parser.add_argument(
        "--show", type=int, default=200, help="rows to print (default: 200)"
    )
    parser.set_defaults(again_from=None, again_to=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_job(
        name: str, job: Callable[[Lake, Options], bool | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    for name, job in {
        "run": _run,
        "acquire": _acquire,
        "reprocess": _reprocess,
    }.items():
        ingest_parser = add_job(name, job)
        ingest_parser.add_argument(
            "downloads", help="Parquet table of staged downloads"
        )
        ingest_parser.add_argument(
            "--again-from",
            metavar="YYYY-MM",
            required=job is _reprocess,
            help="land again from this month",
        )
        ingest_parser.add_argument(
            "--again-to", metavar="YYYY-MM", help="up to this month"
        )
        ingest_parser.add_argument(
            "--min-bytes",
            type=int,
            default=MIN_BYTES,
            help="smaller files count as unpublished",
        )
    add_job("update", _update)
    add_job("report", _report)
    add_job("reconcile", _reconcile)
    add_job("compact", _compact)
    add_job("obsolete", _list_obsolete)
    add_job("alert", _alert).add_argument(
        "--threshold",
        choices=SEVERITIES,
        default=SEVERITIES[alerts.ALERT_THRESHOLD - 1],
    )
    add_job("drop-superseded", _drop_superseded).add_argument(
        "--per-file",
        action="store_true",
        help="keep the newest version of every file instead",
    )
    add_job("quarantine", _quarantine).add_argument(
        "table", help="where to store the findings"
    )
    add_job("adopt-rules", _adopt_rules).add_argument(
        "rules", help="Parquet table of rules"
    )
    add_job("export-definitions", _export_definitions).add_argument("folder")
    add_job("sql", _sql).add_argument("query")
    return parser


def _reprocess_range(options: Options) -> MonthRange | None:
    if options.again_from is None and options.again_to is None:
        return None
    return MonthRange.requested(options.again_from, options.again_to, options.run_date)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.again = _reprocess_range(options)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(options.master)
    paths = options.lake, options.landing, options.definitions
    lake = Lake(spark, *paths, options.file_columns, options.by_header)
    return 1 if options.job(lake, options) else 0
