"""Versions, duplicates and late-arriving rows in the append-only bronze table.

A version is the set of rows from one load (`ingested_at`) for one load month. A reloaded month
appears in bronze twice until it is reprocessed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lead,
    least,
    max_by,
    row_number,
    when,
    xxhash64,
)

from skyledger.functions.flights import (
    has_flight_key,
    on_time,
    operated,
    percent,
    sum_if,
)
from skyledger.functions.months import load_month, month_index
from skyledger.operators.ordering import keep_latest_records
from skyledger.operators.rules import violates_any, clean_rows
from skyledger.schemas import BRONZE, FILING, FLIGHT_KEY
from skyledger.sources.scratch import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize,
    materialize_counted,
)

LOAD_MONTH = ["ingest_year", "ingest_month"]
VERSION = [*LOAD_MONTH, "ingested_at"]


def list_versions(bronze: DataFrame) -> DataFrame:
    """List each version with its row and file counts, number within its month and row count change."""
    version_window = Window.partitionBy(*LOAD_MONTH).orderBy("ingested_at")
    versions = bronze.groupBy(*VERSION).agg(
        count("*").alias("row_count"), count_distinct("source_file").alias("files")
    )
    return versions.withColumns(
        {
            "version": row_number().over(version_window),
            "is_latest": lead("ingested_at").over(version_window).isNull(),
            "row_change": col("row_count") - lag("row_count").over(version_window),
        }
    )


def superseded_by_month(bronze: DataFrame) -> DataFrame:
    """Return the version count, latest version and superseded row count per load month."""
    versions = bronze.groupBy(*VERSION).count()
    return versions.groupBy(load_month()).agg(
        count("*").alias("versions"),
        F.max("ingested_at").alias("kept_ingested_at"),
        (F.sum("count") - max_by("count", "ingested_at")).alias("superseded_rows"),
    )


def latest_version(bronze: DataFrame) -> DataFrame:
    """Return the rows of each load month's latest version, without shuffling bronze itself."""
    # Safe to broadcast: one row per YYYY-MM, so at most 120,000 regardless of bronze's size.
    latest_versions = bronze.groupBy(*LOAD_MONTH).agg(
        F.max("ingested_at").alias("ingested_at")
    )
    return bronze.join(broadcast(latest_versions), VERSION, "left_semi").selectExpr(
        *bronze.columns
    )


def file_versions(bronze: DataFrame) -> DataFrame:
    """Classify each file load as `current`, `replaced` by a later load, or `left_behind`.

    A file is `left_behind` if its month was reloaded without it. Keeping only the latest version
    per month deletes its rows even though nothing replaces them.
    """
    file_loads = materialize(bronze.groupBy(*VERSION, "source_file").count())
    latest_versions = file_loads.groupBy(*LOAD_MONTH).agg(
        F.max("ingested_at").alias("of_month")
    )
    latest_file_load = F.max("ingested_at").over(
        Window.partitionBy(*LOAD_MONTH, "source_file")
    )
    ingested_at = col("ingested_at")
    state = when(ingested_at < latest_file_load, "replaced").when(
        ingested_at < col("of_month"), "left_behind"
    )
    return file_loads.join(latest_versions, LOAD_MONTH).select(
        load_month(),
        "source_file",
        "ingested_at",
        col("count").alias("row_count"),
        state.otherwise("current").alias("state"),
    )


def latest_file_version(bronze: DataFrame) -> DataFrame:
    """Return the rows of each file's latest load, even if its month was later reloaded without it."""
    return keep_latest_records(bronze, [*LOAD_MONTH, "source_file"], ["ingested_at"])


def newest_per_flight(rows: DataFrame) -> DataFrame:
    """Deduplicate by flight key, keeping the most recently ingested row.

    Ties are broken by the remaining columns in schema order, descending, so the result does not
    depend on how rows are batched or how often they are merged. Spark also applies the one-row
    limit per key before the shuffle, so a heavily duplicated flight does not cause skew.
    """
    columns = [name for name in BRONZE.names if name in rows.columns]
    tiebreakers = [name for name in columns if name not in (*FLIGHT_KEY, "ingested_at")]
    dedup_window = Window.partitionBy(*FLIGHT_KEY).orderBy(
        *map(desc, ["ingested_at", *tiebreakers])
    )
    ranked = rows.withColumn("place", row_number().over(dedup_window))
    return ranked.filter(col("place") == 1).selectExpr(*columns)


def flight_record_candidates(
    bronze: DataFrame, through: str = "ingested_at"
) -> DataFrame:
    """Return the candidates for each flight's current record: clean rows with a complete key.

    Ties are broken in column order, so columns after the last required one cannot affect the
    result. Pass that column as `through` to prune the rest.
    """
    required_columns = BRONZE.names[: BRONZE.names.index(through) + 1]
    candidates = clean_rows(bronze).filter(has_flight_key())
    return candidates.selectExpr(
        *dict.fromkeys([*required_columns, *FLIGHT_KEY, "ingested_at"])
    )


def current_flights(bronze: DataFrame, through: str = "ingested_at") -> DataFrame:
    """Return the current record for each flight, with columns up to and including `through`."""
    return newest_per_flight(flight_record_candidates(bronze, through))


def duplicate_flights(
    bronze: DataFrame, max_suspects: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Find flights duplicated within a version, either exactly or with conflicting values.

    Candidate duplicates are found first by counting key hashes. If there are few enough to
    broadcast, only their rows are compared in full; otherwise all rows are.
    """
    keyed = bronze.filter(has_flight_key()).withColumn(
        "hash", xxhash64(*VERSION, *FLIGHT_KEY)
    )
    duplicate_hashes = keyed.groupBy("hash").count().filter(col("count") > 1)
    candidates, candidate_count = materialize_counted(duplicate_hashes.select("hash"))
    if candidate_count <= max_suspects:
        keyed = keyed.join(broadcast(candidates), "hash", "left_semi")
    variants = keyed.groupBy(*VERSION, *FILING.names).count()
    return (
        variants.groupBy(load_month(), "ingested_at", *FLIGHT_KEY)
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .filter(col("copies") > 1)
        .withColumn("kind", when(col("variants") == 1, "repeat").otherwise("conflict"))
    )


def _explode_version_pairs(bronze: DataFrame) -> DataFrame:
    """Return two rows per pair of consecutive versions: one for `older` and one for `newer`."""
    previous_load = lag("ingested_at").over(
        Window.partitionBy(*LOAD_MONTH).orderBy("ingested_at")
    )
    return (
        bronze.select(*VERSION)
        .distinct()
        .select(
            *LOAD_MONTH, previous_load.alias("older"), col("ingested_at").alias("newer")
        )
        .filter(col("older").isNotNull())
        .withColumn("ingested_at", explode(array("older", "newer")))
    )


def version_changes(bronze: DataFrame) -> DataFrame:
    """Count row-level and flight-level changes between each version and the previous one.

    Versions are compared by conditional aggregation instead of a self-join, so a row duplicated
    millions of times cannot cause a join explosion. Months loaded only once are never shuffled.
    """
    version_pairs = broadcast_if_small(
        *materialize_counted(_explode_version_pairs(bronze))
    )
    pair_key = [*LOAD_MONTH, "newer", "older"]
    old_count = col("before")
    new_count = col("now")
    filing_counts = (
        bronze.join(version_pairs, VERSION)
        .groupBy(*pair_key, *FILING.names)
        .agg(
            count_if(col("ingested_at") == col("older")).alias("before"),
            count_if(col("ingested_at") == col("newer")).alias("now"),
        )
    )
    flight_counts = filing_counts.groupBy(*pair_key, *FLIGHT_KEY).agg(
        F.sum(old_count).alias("before"),
        F.sum(new_count).alias("now"),
        F.sum(least(old_count, new_count)).alias("unchanged"),
        bool_or((old_count == 0) | (new_count == 0)).alias("differs"),
    )
    has_key = has_flight_key()
    return flight_counts.groupBy(
        load_month(),
        col("newer").alias("ingested_at"),
        col("older").alias("previous_ingested_at"),
    ).agg(
        F.sum("unchanged").alias("unchanged_rows"),
        F.sum(new_count - col("unchanged")).alias("added_rows"),
        F.sum(old_count - col("unchanged")).alias("removed_rows"),
        count_if(has_key & (old_count == 0)).alias("new_flights"),
        count_if(has_key & (new_count == 0)).alias("gone_flights"),
        count_if(has_key & (old_count > 0) & (new_count > 0) & col("differs")).alias(
            "changed_flights"
        ),
    )


def kpi_restatement(bronze: DataFrame) -> DataFrame:
    """Return the monthly airline KPIs that change when superseded versions are removed.

    Rejected rows are filtered out only after the latest version is determined, because a version
    that contains only rejected rows still supersedes the previous one.
    """
    grain = ["year", "month", "reporting_airline"]
    counts = bronze.groupBy(*VERSION, *grain, violates_any().alias("rejected")).agg(
        count("*").alias("flights"),
        count_if(operated()).alias("operated"),
        count_if(on_time()).alias("on_time"),
    )
    latest_load = F.max("ingested_at").over(Window.partitionBy(*LOAD_MONTH))
    is_latest = col("kept")
    on_time_change = F.round(col("on_time_pct_after") - col("on_time_pct_before"), 2)
    return (
        counts.withColumn("kept", col("ingested_at") == latest_load)
        .filter(~col("rejected"))
        .groupBy(*grain)
        .agg(
            F.sum("flights").alias("flights_before"),
            sum_if(is_latest, "flights").alias("flights_after"),
            percent(F.sum("on_time"), F.sum("operated")).alias("on_time_pct_before"),
            percent(sum_if(is_latest, "on_time"), sum_if(is_latest, "operated")).alias(
                "on_time_pct_after"
            ),
        )
        .filter(col("flights_before") != col("flights_after"))
        .withColumn("on_time_change", on_time_change)
    )


def late_filings(clean: DataFrame) -> DataFrame:
    """Break down each flight month by load month, with the reporting lag and share of flights."""
    months_late = month_index("ingest_year", "ingest_month") - month_index()
    month_total = F.sum("flights").over(Window.partitionBy("year", "month"))
    return (
        clean.filter(col("year").isNotNull())
        .groupBy(*LOAD_MONTH, "year", "month")
        .agg(
            count("*").alias("flights"),
            count_distinct("reporting_airline").alias("airlines"),
        )
        .select(
            load_month(),
            "year",
            "month",
            months_late.try_cast("int").alias("months_late"),
            "flights",
            "airlines",
            percent(col("flights"), month_total).alias("share_pct"),
        )
    )
