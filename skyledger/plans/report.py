"""The run report: seven sections of checks and an overall verdict, appended to a history table."""

import logging
import threading
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from skyledger.functions.severity import ERROR, INFO, SEVERITIES, WARN, severity_rank
from skyledger.gold.store import Gold
from skyledger.operators.acquisition_log import latest_acquisition
from skyledger.operators.alerts import VERDICT_METRIC, VERDICT_SECTION
from skyledger.operators.coverage import monthly_counts
from skyledger.operators.flow_log import latest_update
from skyledger.operators.quality import condensed
from skyledger.operators.rules import RULES, Rule
from skyledger.plans import report_sections as sections
from skyledger.plans.lake import Lake
from skyledger.plans.report_sections import (
    EMPTY_PLACEHOLDER,
    IdFinder,
    build_static_section,
    line,
)
from skyledger.schemas import RUN_REPORTS
from skyledger.session import Result, run_concurrently
from skyledger.sources import sinks
from skyledger.sources.scratch import materialize

SECTION_ERROR_CHARS = 400

logger = logging.getLogger(__name__)

DataFrameFactory = Callable[[], DataFrame]


@dataclass(frozen=True)
class ReportSources:
    """Report inputs. Tables are read lazily, so a broken one fails only the sections using it."""

    bronze: DataFrameFactory
    clean: DataFrameFactory
    rejected: DataFrameFactory
    acquisition_events: DataFrameFactory
    flow_events: DataFrameFactory
    gold: Gold
    rules: Sequence[Rule] = RULES

    @classmethod
    def of(cls, lake: Lake) -> "ReportSources":
        """Create report sources from a lake's stored tables."""
        return cls(
            bronze=lake.bronze.read,
            clean=lake.silver.clean,
            rejected=lake.silver.rejected,
            acquisition_events=lake.acquisition_events,
            flow_events=lake.flow_events,
            gold=lake.gold,
            rules=lake.silver.rules,
        )


def _memoize_once(func: Callable[..., Result]) -> Callable[..., Result]:
    """Cache the first successful result of `func`, ignoring later arguments. Thread-safe."""
    cache, lock = [], threading.Lock()

    def wrapper(*args) -> Result:
        with lock:
            if not cache:
                cache.append(func(*args))
            return cache[0]

    return wrapper


def _cached_summary_loader(
    read_table: DataFrameFactory, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrameFactory:
    """Return a loader that materializes a table summary once, so all sections share one scan."""
    return _memoize_once(lambda: materialize(summarize(read_table())))


def _section_builders(
    sources: ReportSources,
    run_date: date,
    find_update_id: IdFinder,
    find_acquisition_id: IdFinder,
) -> dict[str, DataFrameFactory]:
    gold = sources.gold
    load_bronze = _cached_summary_loader(sources.bronze, monthly_counts)
    load_clean = _cached_summary_loader(sources.clean, condensed)
    load_rejected = _cached_summary_loader(sources.rejected, condensed)
    return {
        "2. Acquisition": lambda: sections.acquisition_section(
            sources.acquisition_events(), find_acquisition_id
        ),
        "3. Coverage": lambda: sections.coverage_section(load_bronze(), run_date),
        "4. Reconciliation": lambda: sections.reconciliation_section(
            load_bronze(),
            load_clean(),
            load_rejected(),
            sources.flow_events,
            find_update_id,
        ),
        "5. Data quality": lambda: sections.data_quality_section(
            load_clean().unionByName(load_rejected()), sources.rules
        ),
        "6. Pipeline": lambda: sections.flows_section(
            sources.flow_events(), find_update_id
        ),
        "7. Gold": lambda: sections.gold_section(
            gold.read, gold.catalog().names, load_clean()
        ),
        "8. Volume": lambda: sections.volume_section(gold.read("airline_monthly_kpi")),
    }


def _materialize_section(lines: DataFrame) -> tuple[DataFrame, Counter]:
    observation = Observation()
    counts = [
        count_if(col("severity") == severity).alias(severity) for severity in SEVERITIES
    ]
    return materialize(lines.observe(observation, *counts)), Counter(observation.get)


def _build_section_or_warn(
    spark: SparkSession, build: DataFrameFactory
) -> tuple[DataFrame, Counter]:
    """Return a section's lines and counts by severity. A failed section becomes one WARN line.

    Spark evaluates lazily, so the section must be materialized here to catch its failures.
    """
    try:
        return _materialize_section(build())
    except Exception as error:
        logger.warning("a report section failed", exc_info=True)
        detail = str(error)[:SECTION_ERROR_CHARS]
        return _materialize_section(
            build_static_section(
                spark, line("SECTION FAILED", type(error).__name__, detail, WARN)
            )
        )


def _try_find_latest_id(find_id: IdFinder, read_log: DataFrameFactory) -> str | None:
    """Return a log's latest run ID, or None if it is unreadable (its section reports the error)."""
    try:
        return find_id(read_log())
    except Exception:
        logger.warning("an event log is unreadable", exc_info=True)
        return None


def _verdict(severity_counts: Counter) -> tuple[str, str]:
    if severity_counts[ERROR]:
        return "FAIL", ERROR
    return (WARN, WARN) if severity_counts[WARN] else ("OK", INFO)


def build_report(
    sources: ReportSources, generated_at: datetime, run_date: date
) -> DataFrame:
    """Build the full report in the `RUN_REPORTS` schema, computing sections concurrently."""
    spark = sources.gold.spark
    generated_at = generated_at.astimezone(UTC)
    find_update_id = _memoize_once(latest_update)
    find_acquisition_id = _memoize_once(latest_acquisition)
    builders = _section_builders(sources, run_date, find_update_id, find_acquisition_id)
    section_results = run_concurrently(
        spark, lambda build: _build_section_or_warn(spark, build), builders.values()
    )
    update_id = _try_find_latest_id(find_update_id, sources.flow_events)
    acquisition_id = _try_find_latest_id(
        find_acquisition_id, sources.acquisition_events
    )

    severity_counts = sum((counts for _, counts in section_results), Counter())
    verdict, severity = _verdict(severity_counts)
    verdict_detail = (
        f"{severity_counts[ERROR]} error(s), {severity_counts[WARN]} warning(s)"
    )
    header_lines = [
        line(VERDICT_METRIC, verdict, verdict_detail, severity),
        line("Pipeline update", EMPTY_PLACEHOLDER if update_id is None else update_id),
        line(
            "Acquisition run",
            EMPTY_PLACEHOLDER if acquisition_id is None else acquisition_id,
        ),
        line("Generated at", f"{generated_at:%Y-%m-%d %H:%M} UTC"),
    ]

    section_dfs = [
        build_static_section(spark, *header_lines).withColumn(
            "section", lit(VERDICT_SECTION)
        )
    ]
    seq_offset = len(header_lines)
    for title, (lines, counts) in zip(builders, section_results, strict=True):
        section_columns = {"section": lit(title), "seq": col("seq") + seq_offset}
        section_dfs.append(lines.withColumns(section_columns))
        seq_offset += counts.total()

    candidate_ids = (update_id, acquisition_id, generated_at.isoformat())
    metadata_columns = {
        "run_id": lit(
            next(candidate for candidate in candidate_ids if candidate is not None)
        ),
        "generated_at": lit(generated_at),
        "severity_rank": severity_rank(col("severity")),
    }
    return (
        reduce(DataFrame.unionByName, section_dfs)
        .withColumns(metadata_columns)
        .select(*RUN_REPORTS.names)
    )


def write_report(
    sources: ReportSources,
    history_path: str,
    generated_at: datetime | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build the report, append it to the table at `history_path`, and return it.

    A FAIL verdict does not raise: failures are surfaced by the alert, which needs the report.
    """
    generated_at = generated_at or datetime.now(UTC)
    report = build_report(
        sources, generated_at, run_date or generated_at.astimezone(UTC).date()
    )
    sinks.append(report.hint("rebalance"), history_path, RUN_REPORTS)
    return report
