"""Parse landed CSV files into typed filings using Spark's built-in CSV reader."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    nullif,
    raise_error,
    replace,
    sort_array,
    transform,
    url_decode,
)

from skyledger.functions.csv_text import parse_header, try_cast_field
from skyledger.schemas import FILING, TEXT, build_schema
from skyledger.sources import storage
from skyledger.sources.landing import folder_month

_CSV_OPTIONS = {"header": "true", "escape": '"'}
_LINEAGE_COLUMNS = ["source_file", "ingest_year", "ingest_month", "ingested_at"]


def validate_layout(columns: Sequence[str]) -> list[str]:
    """Return the lowercased column names, raising on duplicates or missing filing columns."""
    names = [name.lower() for name in columns]
    if invalid_names := [
        name for name in dict.fromkeys(FILING.names + names) if names.count(name) != 1
    ]:
        raise ValueError(
            f"the file columns must name these exactly once: {', '.join(invalid_names)}"
        )
    return names


def read_by_position(
    spark: SparkSession, files: pa.Table, layout: Sequence[str]
) -> DataFrame:
    """Read the files from `landing.open_files` as bronze rows, using the column order in `layout`."""
    lineage_df = _build_file_metadata(spark, files.drop("header"))
    raw_df = _read_raw_fields(files, len(layout), lineage_df)
    return raw_df.select(
        *_cast_filing_columns([col(f"_{layout.index(n)}") for n in FILING.names]),
        *_LINEAGE_COLUMNS,
    )


def read_by_header(spark: SparkSession, files: pa.Table) -> DataFrame:
    """Read bronze rows like `read_by_position`, but resolve columns from each file's header.

    Duplicate column names resolve to the first occurrence. Non-empty fields outside the filing
    schema go into the `further` map. All layouts are read together: column indices are computed
    once per file and looked up for each row.
    """
    header_names = col("names")
    filing_names = lit(FILING.names)

    def find_indices(column_names: Column | str) -> Column:
        return transform(
            column_names,
            lambda name: (array_position(header_names, name) - 1).cast("int"),
        )

    layouts_df = (
        _build_file_metadata(spark, files)
        .withColumn("names", parse_header("header"))
        .withColumn(
            "further_names",
            sort_array(array_except(header_names, array_append(filing_names, ""))),
        )
        .withColumns(
            {
                "places": find_indices(filing_names),
                "further_places": find_indices("further_names"),
            }
        )
    )
    num_fields = max(
        header.count(",") + 1 for header in files["header"].unique().to_pylist()
    )
    raw_df = _read_raw_fields(files, num_fields, layouts_df.drop("header", "names"))
    raw_df = raw_df.withColumn(
        "fields", array(*(f"_{index}" for index in range(num_fields)))
    )

    raw_columns = [get("fields", col("places")[index]) for index in range(len(FILING))]
    extra_values = transform("further_places", lambda index: get("fields", index))
    extra_fields = map_filter(
        map_from_arrays("further_names", extra_values), lambda _, value: value != ""
    )
    return raw_df.select(
        *_cast_filing_columns(raw_columns),
        *_LINEAGE_COLUMNS,
        extra_fields.alias("further"),
    )


def format_extra_fields(map_col: str = "further") -> Column:
    """Format extra fields as name=value pairs, sorted by name and joined by " | "; null if empty."""
    entries = sort_array(map_entries(map_col))
    pairs = transform(entries, lambda entry: concat(entry.key, lit("="), entry.value))
    return nullif(array_join(pairs, " | "), lit(""))


def scan_settings(spark: SparkSession, files: pa.Table) -> dict[str, str]:
    """Return settings that divide the default parallelism among the monthly scans of `files`."""
    tasks_per_month = math.ceil(
        spark.sparkContext.defaultParallelism / len(_group_locations_by_month(files))
    )
    return {"spark.sql.files.minPartitionNum": str(tasks_per_month)}


def _group_locations_by_month(files: pa.Table) -> list[list[str]]:
    """Group file locations by month.

    Months are scanned separately so that each task writes a single file without a shuffle.
    """
    locations_by_month = defaultdict(list)
    for file in files.select(["source_file", "location"]).to_pylist():
        month = tuple(re.findall("(?:year|month)=[0-9]+", file["source_file"]))
        locations_by_month[month].append(storage.literally(file["location"]))
    return list(locations_by_month.values())


def _build_file_metadata(spark: SparkSession, files: pa.Table) -> DataFrame:
    return spark.createDataFrame(files).withColumns(folder_month("source_file"))


def _read_raw_fields(
    files: pa.Table, num_fields: int, metadata_df: DataFrame
) -> DataFrame:
    """Read the first `num_fields` fields of each line as strings and join the file metadata.

    The schema has one extra column that is never selected, so the parser pads or truncates lines
    with a different field count instead of treating them as malformed.
    """
    schema = build_schema(**{f"_{index}": TEXT for index in range(num_fields + 1)})
    reader = metadata_df.sparkSession.read.schema(schema).options(**_CSV_OPTIONS)
    monthly_dfs = [
        reader.csv(paths).selectExpr("*", "_metadata.file_path")
        for paths in _group_locations_by_month(files)
    ]
    raw_df = reduce(DataFrame.union, monthly_dfs)
    # The path is percent-encoded. Escape plus signs so url_decode does not turn them into spaces.
    location = url_decode(replace("file_path", lit("+"), lit("%2B")))
    # Normalize the join key: a URI without an authority can be scheme:/path or scheme:///path.
    raw_df = raw_df.withColumn("location", replace(location, lit(":///"), lit(":/")))
    # Broadcasting is safe because a batch has a bounded number of files.
    joined_df = raw_df.join(broadcast(metadata_df), "location", "left")
    unlisted_file_error = raise_error(
        concat(lit("read a file that was not listed: "), "location")
    )
    return joined_df.withColumn(
        "source_file", coalesce("source_file", unlisted_file_error)
    )


def _cast_filing_columns(raw_columns: Sequence[Column]) -> list[Column]:
    pairs = zip(raw_columns, FILING, strict=True)
    return [
        try_cast_field(column, field.dataType).alias(field.name)
        for column, field in pairs
    ]
