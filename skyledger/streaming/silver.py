"""The silver layer: bronze split into a clean table and an audit table of rejected rows."""

import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StructType

from skyledger.operators.rules import RULES, Rule, score
from skyledger.schemas import BRONZE, INT, LONG, TEXT, build_schema
from skyledger.sources import sinks, storage
from skyledger.sources.tables import read_or_empty
from skyledger.sources.tally import ReportCallback, BatchCountStore

CLEAN = "flights_clean"
REJECTED = "flights_rejected"


class Silver:
    """The clean and rejected silver tables stored under `root`.

    A generation consists of both tables and their streaming checkpoint. Incremental runs append
    to the current generation. A rebuild writes a new generation and then switches to it, so readers
    see both tables change atomically and a failed rebuild leaves the current tables intact.

    Clean rows are partitioned by flight month to match how gold reads them. Rejected rows are
    partitioned by ingestion month because their flight dates may be invalid.
    """

    def __init__(
        self, spark: SparkSession, root: str, bronze_schema: StructType = BRONZE
    ):
        self.spark = spark
        self._schema = build_schema(bronze_schema, rejection_reason=TEXT)
        self._root = storage.qualify_path(spark, root)
        self._note = f"{self._root}/current.json"

    @property
    def generation(self) -> str:
        """The name of the current generation; it changes with every rebuild."""
        return storage.read_job_state(self._note).get("generation", "initial")

    @property
    def rules(self) -> tuple[Rule, ...]:
        """The validation rules applied to the current generation."""
        stored_rules = storage.read_job_state(self._note).get("rules")
        return (
            RULES
            if stored_rules is None
            else tuple(Rule(**rule) for rule in stored_rules)
        )

    def clean(self) -> DataFrame:
        """Return the rows that pass every rule. Filters on year and month prune partitions."""
        partition_cols = {"year": col("folder_year"), "month": col("folder_month")}
        return (
            self._read(CLEAN)
            .withColumns(partition_cols)
            .selectExpr(*self._schema.names)
        )

    def rejected(self) -> DataFrame:
        """Return the rows that fail validation, with their rejection reasons."""
        return self._read(REJECTED).selectExpr(*self._schema.names)

    def scored(self) -> DataFrame:
        """Return the union of the clean and rejected tables."""
        return self.clean().unionByName(self.rejected())

    def months_changed(self, after_batch: int) -> dict[tuple[int | None, int], int]:
        """Map each flight month with clean rows added after `after_batch` to its latest batch ID."""
        new_rows_df = self._read(CLEAN).filter(col("batch") > after_batch)
        months_df = new_rows_df.groupBy("folder_year", "folder_month").agg(
            F.max("batch")
        )
        return {
            (year, month): batch_id for year, month, batch_id in months_df.collect()
        }

    def catch_up(
        self, bronze_df: DataFrame, report: ReportCallback | None = None
    ) -> Counter:
        """Incrementally load unprocessed rows from the bronze stream into the silver tables.

        Return the row counts added per table since the last completed run and pass them to `report`.
        """
        if storage.read_job_state(self._note).get("outdated"):
            return self.rebuild(bronze_df, report=report)
        return self._split(bronze_df, self.generation, self.rules).close(report)

    def rebuild(
        self,
        bronze_df: DataFrame,
        rules: Sequence[Rule] | None = None,
        report: ReportCallback | None = None,
    ) -> Counter:
        """Reprocess the entire bronze stream. If provided, `rules` also apply to all later runs."""
        rules = self.rules if rules is None else rules
        generation = f"rebuild-{uuid.uuid4().hex}"
        count_store = self._split(bronze_df, generation, rules)
        state = {"generation": generation, "rules": [asdict(rule) for rule in rules]}
        storage.write_note(self._note, state)
        return count_store.close(report)

    def obsolete_folders(self) -> list[str]:
        """List superseded and failed generation directories, to be deleted once no job uses them."""
        entries = storage.list_folder(self._root).items()
        names = {name for name, entry in entries if not entry.is_file} - {
            self.generation
        }
        return [f"{self._root}/{name}" for name in sorted(names)]

    def mark_outdated(self) -> None:
        """Force a rebuild on the next `catch_up`. Call this before rewriting any part of bronze."""
        storage.write_note(
            self._note, storage.read_job_state(self._note) | {"outdated": True}
        )

    def store_batch(self, scored_df: DataFrame, batch_id: int, generation: str) -> dict:
        """Route scored rows to the two tables in one write, so nothing is cached or scored twice.

        If an interruption leaves the batch in only one table, replay overwrites the partial output.
        """
        is_clean = col("rejection_reason").isNull()
        ingest_year, ingest_month = (
            col(c).try_cast("int") for c in ("ingest_year", "ingest_month")
        )
        partition_cols = {
            "table": when(is_clean, CLEAN).otherwise(REJECTED),
            "folder_year": when(is_clean, col("year")).otherwise(ingest_year),
            "folder_month": when(is_clean, col("month")).otherwise(ingest_month),
        }
        observation = Observation()
        routed_df = scored_df.withColumns(partition_cols).observe(
            observation,
            count_if(is_clean).alias(CLEAN),
            count_if(~is_clean).alias(REJECTED),
        )
        sinks.write_batch(
            routed_df,
            f"{self._root}/{generation}/tables",
            batch_id,
            list(partition_cols),
        )
        return observation.get

    def _split(
        self, bronze_df: DataFrame, generation: str, rules: Sequence[Rule]
    ) -> BatchCountStore:
        count_store = BatchCountStore(f"{self._root}/{generation}/tally.json")

        def process_batch(scored_df: DataFrame, batch_id: int) -> None:
            count_store.finish(
                str(batch_id), self.store_batch(scored_df, batch_id, generation)
            )

        # Each month has a partition in both tables, and a single backlog task can span years.
        checkpoint = f"{self._root}/{generation}/checkpoint"
        sinks.process_available_batches(
            score(bronze_df, rules),
            process_batch,
            checkpoint,
            writers=sinks.SMALL_WRITERS,
        )
        return count_store

    def _read(self, table: str) -> DataFrame:
        path = f"{self._root}/{self.generation}/tables/table={table}"
        read_schema = build_schema(
            self._schema, folder_year=INT, folder_month=INT, batch=LONG
        )
        return read_or_empty(self.spark, path, read_schema)
