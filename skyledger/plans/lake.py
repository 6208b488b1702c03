"""Data lake layout: all tables and their checkpoints under one root folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.gold.catalog import ADDITIONAL_TABLES, STANDARD_TABLES
from skyledger.gold.store import Gold
from skyledger.schemas import ACQUISITION_EVENTS, FLOW_EVENTS, RUN_REPORTS
from skyledger.sources import storage
from skyledger.sources.downloads import LandingWriter
from skyledger.sources.tables import read_or_empty
from skyledger.streaming.bronze import Bronze
from skyledger.streaming.silver import Silver


class Lake:
    """A data lake stored under `root`. Tables are created on first write.

    The `landing` and gold `definitions` folders may be outside `root`. `file_columns` and
    `by_header` control how `Bronze` maps CSV fields to columns; mapping by header also enables
    the `ADDITIONAL_TABLES`. Only one job may write to a lake at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing: str | None = None,
        definitions: str | None = None,
        file_columns: Sequence[str] | None = None,
        by_header: bool = False,
    ):
        self.packaged_tables = STANDARD_TABLES + (
            ADDITIONAL_TABLES if by_header else ()
        )
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.landing = storage.qualify_path(spark, landing or f"{self.root}/landing")
        self.bronze = Bronze(spark, f"{self.root}/bronze", file_columns, by_header)
        self.silver = Silver(spark, f"{self.root}/silver", self.bronze.schema)
        self.gold = Gold(spark, f"{self.root}/gold", definitions, self.packaged_tables)
        self.acquisition_events_path = f"{self.root}/ops/acquisition_events"
        self.flow_events_path = f"{self.root}/ops/flow_events"
        self.run_reports_path = f"{self.root}/ops/run_reports"

    def lander(self) -> LandingWriter:
        """Return a function that Spark tasks use to write files to the landing folder."""
        landing_dir = self.landing
        return lambda path, content: storage.write_file(
            f"{landing_dir}/{path}", content
        )

    def acquisition_events(self) -> DataFrame:
        """Read the acquisition event log."""
        return read_or_empty(
            self.spark, self.acquisition_events_path, ACQUISITION_EVENTS
        )

    def flow_events(self) -> DataFrame:
        """Read the event log of pipeline updates."""
        return read_or_empty(self.spark, self.flow_events_path, FLOW_EVENTS)

    def run_reports(self) -> DataFrame:
        """Read the run report history."""
        return read_or_empty(self.spark, self.run_reports_path, RUN_REPORTS)

    def tables(self) -> dict[str, DataFrame]:
        """Return the current tables by name. Gold tables are included only once written."""
        existing_gold_names = filter(self.gold.has, self.gold.catalog().names)
        return {
            "bronze": self.bronze.read(),
            "bronze_dropped": self.bronze.dropped(),
            "bronze_files": self.bronze.loaded_files(),
            "silver_clean": self.silver.clean(),
            "silver_rejected": self.silver.rejected(),
            **{name: self.gold.read(name) for name in existing_gold_names},
            "acquisition_events": self.acquisition_events(),
            "flow_events": self.flow_events(),
            "run_reports": self.run_reports(),
        }

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name, for use in `spark.sql`."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
