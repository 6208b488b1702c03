"""Gold table definitions, stored as a folder with one NAME.sql file per table.

A definition references its inputs with placeholders, either `{flights_clean}` or another gold
table, and its output must include `year` and `month`. Escape literal braces by doubling them.

The `-- refresh: by month` directive declares that each month's output depends only on that month's
input, and that adding flights never makes it empty. Such tables are refreshed incrementally.

The `-- shared step` directive marks an intermediate result that is not published as a table. It is
computed once per refresh for all its consumers, and materialized only if referenced more than once.
"""

import hashlib
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import storage

CLEAN_FLIGHTS = "flights_clean"

# Tables bundled with the package, in run report order.
STANDARD_TABLES = (
    "airline_monthly_kpi",
    "route_monthly_kpi",
    "route_summary",
    "airport_daily_ops",
    "delay_cause_analysis",
    "time_block_performance",
    "cancellation_analysis",
    "monthly_trend",
)

# Tables that require the extra source columns, and the bundled shared steps.
ADDITIONAL_TABLES = ("diversion_analysis",)
SHARED_STEPS = ("airline_cells", "route_cells", "route_services")


@dataclass(frozen=True)
class Catalog:
    """SQL definitions of the gold tables, keyed by table name."""

    sql: dict[str, str]

    def __post_init__(self) -> None:
        # Names are used as output folders on refresh, so validate them to prevent path traversal.
        if invalid := [
            name for name in self.sql if not re.fullmatch(r"[a-z][a-z0-9_]*", name)
        ]:
            raise ValueError(
                f"gold tables are named in lower case, digits and _, unlike {invalid}"
            )

    @classmethod
    def standard(cls, tables: Sequence[str] = STANDARD_TABLES) -> "Catalog":
        """Load the bundled definitions of `tables` and the shared steps."""
        folder = resources.files(__package__) / "definitions"
        names = (*tables, *SHARED_STEPS)
        return cls(
            {name: (folder / f"{name}.sql").read_text("utf-8") for name in names}
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Catalog":
        """Load the current definitions from `folder`."""
        folder = storage.qualify_path(spark, folder)
        files = sorted(
            name for name in storage.list_folder(folder) if name.endswith(".sql")
        )
        if not files:
            raise ValueError(f"no gold definitions in {folder}")
        return cls(
            {f.removesuffix(".sql"): storage.read_text(f"{folder}/{f}") for f in files}
        )

    @property
    def names(self) -> list[str]:
        """All table names: standard tables in report order, then the rest alphabetically."""
        standard = [name for name in STANDARD_TABLES if name in self.sql]
        others = sorted(self.sql.keys() - set(standard))
        return [name for name in standard + others if not self.is_step(name)]

    def is_step(self, name: str) -> bool:
        """Return whether a definition is a shared step rather than a table."""
        return bool(re.search(r"^-- shared step\s*$", self.sql[name], re.MULTILINE))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the definitions to `folder` for analysts to edit."""
        folder = storage.qualify_path(spark, folder)
        for name, sql in self.sql.items():
            storage.write_text(f"{folder}/{name}.sql", sql)

    def _inputs(self, name: str) -> list[str]:
        return [
            field
            for _, field, _, _ in string.Formatter().parse(self.sql[name])
            if field
        ]

    def times_read(self, name: str) -> int:
        """Count the references to a table or shared step across all definitions."""
        return sum(self._inputs(consumer).count(name) for consumer in self.sql)

    def reads_flights(self, name: str) -> bool:
        """Return whether a table reads the clean flights, directly or through a shared step."""
        steps = filter(self.is_step, self.upstream(name))
        return CLEAN_FLIGHTS in self._inputs(name) or any(
            map(self.reads_flights, steps)
        )

    def upstream(self, name: str) -> list[str]:
        """Return the gold tables and shared steps that a definition directly depends on."""
        tables = sorted(set(self._inputs(name)) - {CLEAN_FLIGHTS})
        undefined = [table for table in tables if table not in self.sql]
        if undefined:
            raise ValueError(f"{name} reads undefined tables: {', '.join(undefined)}")
        return tables

    def stages(self) -> Iterator[tuple[str, ...]]:
        """Yield groups of tables in topological order; each depends only on earlier groups."""
        sorter = TopologicalSorter({name: self.upstream(name) for name in self.sql})
        sorter.prepare()
        while sorter.is_active():
            tables = []
            while ready := sorter.get_ready():
                sorter.done(*filter(self.is_step, ready))
                tables += [name for name in ready if not self.is_step(name)]
            yield tuple(tables)
            sorter.done(*tables)

    def by_month(self, name: str) -> bool:
        """Return whether a table and all its dependencies support incremental refresh by month."""
        directive = re.search(
            r"^-- refresh: by month\s*$", self.sql[name], re.MULTILINE
        )
        return bool(directive) and all(
            self.by_month(table) for table in self.upstream(name)
        )

    def fingerprint(self, name: str) -> str:
        """Return a hash that changes whenever the table's SQL or any upstream SQL changes."""
        parts = [
            self.sql[name],
            *(self.fingerprint(table) for table in self.upstream(name)),
        ]
        return hashlib.sha256("\n".join(parts).encode()).hexdigest()

    def apply(
        self, name: str, flights: DataFrame, upstream: dict[str, DataFrame]
    ) -> DataFrame:
        """Run a definition's SQL against the clean flights and the given upstream DataFrames."""
        return flights.sparkSession.sql(
            self.sql[name], **{CLEAN_FLIGHTS: flights}, **upstream
        )

    def compute(self, name: str, flights: DataFrame) -> DataFrame:
        """Compute a table and its dependencies from clean flights without materializing them."""
        upstream = {
            table: self.compute(table, flights) for table in self.upstream(name)
        }
        return self.apply(name, flights, upstream)
