"""Gold table storage, with full refresh and incremental refresh by month."""

import threading
from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from skyledger.gold.catalog import STANDARD_TABLES, Catalog
from skyledger.operators.flow_log import COMPLETE_RECOMPUTE
from skyledger.session import run_concurrently
from skyledger.sources import sinks, storage
from skyledger.sources.scratch import new_workspace
from skyledger.sources.update_log import UpdateLog
from skyledger.sources.versioned import VersionedTable

FlightMonth = tuple[int | None, int]

# Logged refresh techniques, in addition to COMPLETE_RECOMPUTE (a rebuild from all clean flights).
NO_CHANGE = "NO_CHANGE"
PARTITION_OVERWRITE = "PARTITION_OVERWRITE"
REBUILT_FROM_GOLD = "REBUILT_FROM_GOLD"

_PARTITION_COLUMNS = ["year", "month"]


def collect_flight_months(clean: DataFrame) -> list[FlightMonth]:
    """Collect the distinct (year, month) pairs in the clean flights."""
    return [
        tuple(row) for row in clean.select(*_PARTITION_COLUMNS).distinct().collect()
    ]


def _month_filter(months: Collection[FlightMonth]) -> Column:
    by_year = {}
    for year, month in months:
        by_year.setdefault(year, []).append(month)
    predicates = (
        col("year").eqNullSafe(y) & col("month").isin(m) for y, m in by_year.items()
    )
    return reduce(or_, predicates)


class Gold:
    """Gold tables stored under `root`. Incremental tables are partitioned by year and month.

    `definitions` is a folder of SQL files that is reloaded on every refresh. If omitted, the
    bundled definitions of the `packaged` tables are used. Each table is updated atomically and is
    left unchanged if its refresh fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        definitions: str | None = None,
        packaged: Sequence[str] = STANDARD_TABLES,
    ):
        self.spark = spark
        self._root = storage.qualify_path(spark, root)
        self._definitions = definitions
        self._packaged = packaged

    def catalog(self) -> Catalog:
        """Load the current table definitions."""
        if self._definitions is None:
            return Catalog.standard(self._packaged)
        return Catalog.from_folder(self.spark, self._definitions)

    def has(self, name: str) -> bool:
        """Return whether a table exists in storage."""
        return self._table(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read a stored table. Raises if it was never written."""
        return self._table(name).read()

    def obsolete_folders(self) -> list[str]:
        """List folders superseded by refreshes, which can be deleted once no job uses them."""
        tables = map(self._table, self.catalog().names)
        return [folder for table in tables for folder in table.obsolete_folders()]

    def refresh(
        self,
        clean: DataFrame,
        months: Collection[FlightMonth] | None = None,
        log: UpdateLog | None = None,
    ) -> None:
        """Refresh every table from all `clean` flights, running independent tables concurrently.

        `months` lists the flight months with new rows since the last refresh. Only those are
        recomputed, except in tables that are missing or whose SQL has changed. Omit `months` for a
        full refresh. Both modes are safe to retry after an interruption.
        """
        catalog, log = self.catalog(), log or UpdateLog()
        full, incremental = (
            _Inputs(self, catalog, clean, scope) for scope in (None, months)
        )

        def refresh_table(name: str) -> None:
            flow = f"lake.gold.{name}"
            with log.flow(flow):
                technique = self._technique(catalog, name, months)
                log.planned(flow, technique)
                inputs = incremental if technique == PARTITION_OVERWRITE else full
                log.wrote(
                    flow,
                    0 if technique == NO_CHANGE else self._write(catalog, name, inputs),
                )

        for names in catalog.stages():
            run_concurrently(self.spark, refresh_table, names)

    def _technique(self, catalog: Catalog, name: str, months: Collection | None) -> str:
        if months is None or self._table(name).label != catalog.fingerprint(name):
            return COMPLETE_RECOMPUTE
        if not months:
            return NO_CHANGE
        if catalog.by_month(name):
            return PARTITION_OVERWRITE
        return COMPLETE_RECOMPUTE if catalog.reads_flights(name) else REBUILT_FROM_GOLD

    def _write(self, catalog: Catalog, name: str, inputs: "_Inputs") -> int:
        """Publish a table, rebalanced for even file sizes, and return the written row count."""
        partition_by = _PARTITION_COLUMNS if catalog.by_month(name) else []
        metrics = Observation()
        df = inputs.apply(name).hint("rebalance", *partition_by)
        self._table(name).publish(
            df.observe(metrics, count("*").alias("rows")),
            partition_by,
            keep_others=inputs.months is not None,
            label=catalog.fingerprint(name),
        )
        return metrics.get["rows"]

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self._root}/{name}")


class _Inputs:
    """Resolves the input DataFrames for one refresh, filtered to `months` if given."""

    def __init__(
        self, gold: Gold, catalog: Catalog, clean: DataFrame, months: Collection | None
    ):
        self._gold = gold
        self._catalog = catalog
        self._clean = clean
        self.months = months
        self._steps = {}
        self._locks = {name: threading.Lock() for name in catalog.sql}

    def apply(self, name: str) -> DataFrame:
        upstream = {
            table: self._rows_of(table) for table in self._catalog.upstream(name)
        }
        return self._catalog.apply(name, self._in_scope(self._clean), upstream)

    def _rows_of(self, name: str) -> DataFrame:
        if not self._catalog.is_step(name):
            return self._in_scope(self._gold.read(name))
        if self._catalog.times_read(name) == 1:
            return self.apply(name)
        with self._locks[name]:
            if name not in self._steps:
                scratch_path = new_workspace(self._gold.spark, name)
                self._steps[name] = sinks.create_table(self.apply(name), scratch_path)
            return self._steps[name]

    def _in_scope(self, df: DataFrame) -> DataFrame:
        return df if self.months is None else df.filter(_month_filter(self.months))
