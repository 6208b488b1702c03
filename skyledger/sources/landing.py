"""Landing folder I/O for CSV files laid out as year=YYYY/month=MM/FEED_flights_YYYY_MM.csv.

Functions take the folder as a fully qualified location and return paths relative to it.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    format_string,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import LONG, TEXT, TIMESTAMP, build_schema
from skyledger.sources import storage
from skyledger.sources.tables import create_local_df

# Columns that uniquely identify a file version.
FILE_VERSION_SCHEMA = build_schema(
    source_file=TEXT, modified_at=TIMESTAMP, file_bytes=LONG
)

# `problem` value for a file version that was replaced or deleted between listing and reading.
FILE_MISSING = "gone"

CHUNK_BYTES = 8 << 20

_MONTH_FILE_PATTERN = (
    r"^year=([0-9]{4})/month=(0[1-9]|1[0-2])/([^/]*?)_?flights_\1_\2\.csv\z"
)

# Hadoop cannot open a name with a colon, and may decompress or skip a file based on its suffix.
_PLAIN_PATH_PATTERN = re.compile(r"[^:]*\.csv", re.IGNORECASE)
_EPOCH = datetime.fromtimestamp(0, UTC)


def month_file_path() -> Column:
    """Build the relative landing path from the `feed`, `year` and `month` columns."""
    path_template = "year=%1$s/month=%2$s/%3$s_flights_%1$s_%2$s.csv"
    return format_string(path_template, "year", "month", "feed")


def folder_month(path_col: str) -> dict[str, Column]:
    """Extract `ingest_year` and `ingest_month` from a path column; each is null if absent."""
    return {
        "ingest_year": regexp_substr(path_col, lit("(?<=year=)[0-9]{4}")),
        "ingest_month": regexp_substr(path_col, lit("(?<=month=)[0-9]{2}")),
    }


def month_file_parts() -> dict[str, Column]:
    """Extract `month_key` and `feed` from `path`; null unless the filename matches its partition."""
    is_valid_path = col("path").rlike(_MONTH_FILE_PATTERN)
    return {
        "month_key": when(
            is_valid_path, regexp_replace("path", _MONTH_FILE_PATTERN, "$1-$2")
        ),
        "feed": when(is_valid_path, regexp_extract("path", _MONTH_FILE_PATTERN, 3)),
    }


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's `content` to its `path` in the folder, from the executors."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                if ".." in path.split("/"):
                    raise ValueError(f"{path!r} leads out of the landing folder")
                storage.write_file(f"{folder}/{path}", [content.as_py()])
            yield batch.select(["path"])

    binary_df = files_df.select("path", col("content").cast("binary"))
    binary_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def list_month_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files whose names match their partition: `path`, `file_bytes`, `month_key` and `feed`.

    Executors list the month folders. Unlike Spark's file sources, this includes empty files.
    """

    def list_subfolders(location: str, pattern: str) -> list[str]:
        names = [
            name
            for name, entry in storage.list_folder(location).items()
            if not entry.is_file
        ]
        return [name for name in names if re.fullmatch(pattern, name)]

    def list_file_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for month in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            entries = storage.list_folder(f"{folder}/{month}").items()
            sizes = {
                f"{month}/{name}": entry.size
                for name, entry in entries
                if entry.is_file
            }
            if sizes:
                yield pa.record_batch(
                    {"path": list(sizes), "file_bytes": list(sizes.values())}
                )

    month_folders = [
        {"folder": f"{year}/{month}"}
        for year in list_subfolders(folder, "year=[0-9]{4}")
        for month in list_subfolders(f"{folder}/{year}", "month=[0-9]{2}")
    ]
    return (
        create_local_df(spark, month_folders, build_schema(folder=TEXT))
        .mapInArrow(list_file_sizes, "path string, file_bytes bigint")
        .withColumns(month_file_parts())
        .where(col("month_key").isNotNull())
    )


def landed_months(month_files_df: DataFrame) -> DataFrame:
    """Aggregate the output of `list_month_files` into file counts and total bytes per month."""
    return month_files_df.groupBy("month_key").agg(
        count("*").alias("files"), F.sum("file_bytes").alias("total_bytes")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all non-empty, non-hidden files under the folder as `FILE_VERSION_SCHEMA` rows.

    The driver only discovers folders down to the month level; executors list the files.
    """

    def list_subfolders(parents: list[str]) -> list[str]:
        return [
            f"{parent}{name}/"
            for parent in parents
            for name, entry in storage.list_folder(f"{folder}/{parent}").items()
            if entry.type == fs.FileType.Directory
        ]

    def list_file_versions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for prefix in (name for batch in batches for name in batch["part"].to_pylist()):
            entries = storage.list_folder(
                f"{folder}/{prefix}", recursive=prefix.count("/") == 2
            )
            versions = [
                _to_file_version(prefix + name, entry)
                for name, entry in entries.items()
                if entry.is_file
                and entry.size
                and not re.search("(^|/)[._]", prefix + name)
            ]
            yield pa.RecordBatch.from_pylist(versions, arrow_schema)

    year_folders = list_subfolders([""])
    arrow_schema = to_arrow_schema(FILE_VERSION_SCHEMA)
    prefixes = [
        {"part": prefix}
        for prefix in ("", *year_folders, *list_subfolders(year_folders))
    ]
    return create_local_df(spark, prefixes, build_schema(part=TEXT)).mapInArrow(
        list_file_versions, FILE_VERSION_SCHEMA
    )


def _to_file_version(path: str, entry: fs.FileInfo) -> dict:
    modified_at = _EPOCH + timedelta(milliseconds=entry.mtime_ns // 1_000_000)
    return {"source_file": path, "modified_at": modified_at, "file_bytes": entry.size}


def _decode_header(line: bytes) -> str:
    return line.removesuffix(b"\n").removesuffix(b"\r").decode("utf-8-sig", "replace")


def open_files(files_df: DataFrame, folder: str, staging_folder: str) -> DataFrame:
    """Add each file's `header` and a Spark-readable `location` to the output of `list_files`.

    Files with names that Spark cannot handle are copied to `staging_folder` under safe names.
    Files that are unreadable or have changed since listing get a `problem` value instead.
    """

    def prepare_file(file: dict) -> dict:
        location = f"{folder}/{file['source_file']}"
        try:
            entry = storage.get_file_info(location)
            if not (
                entry.is_file
                and _to_file_version(file["source_file"], entry).items() <= file.items()
            ):
                return {"problem": FILE_MISSING}
            with storage.open_file(location) as source:
                header = _decode_header(source.readline(CHUNK_BYTES))
                if not _PLAIN_PATH_PATTERN.fullmatch(file["source_file"]):
                    source.seek(0)
                    location = f"{staging_folder}/{uuid.uuid4().hex}.csv"
                    storage.write_file(
                        location, iter(partial(source.read, CHUNK_BYTES), b"")
                    )
        except OSError as error:
            return {"problem": repr(error)}
        return {"header": header, "location": location}

    def prepare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prepared_files = [file | prepare_file(file) for file in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(prepared_files, to_arrow_schema(schema))

    schema = build_schema(files_df.schema, header=TEXT, location=TEXT, problem=TEXT)
    return _repartition_for_parallelism(files_df, "source_file").mapInArrow(
        prepare_partition, schema
    )


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all files as line-aligned chunks: `path`, `header`, `first_line` (1-based) and `content`.

    A chunk contains the lines that start within one split of `chunk_bytes`. Only split boundaries
    are shuffled, so a file of any size can be read in parallel across tasks.
    """

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with storage.open_file(f"{folder}/{split['path']}") as source:
                header = _decode_header(source.readline(CHUNK_BYTES))
                source.seek(max(split["start"] - 1, 0))
                skipped_bytes = len(source.readline()) - 1 if split["start"] else 0
                content = source.read(max(chunk_bytes - skipped_bytes, 0))
                if content and not content.endswith(b"\n"):
                    content += source.readline()
            chunk = split | {
                "header": header,
                "content": content.decode(errors="replace"),
            }
            yield pa.RecordBatch.from_pylist([chunk])

    def with_content(splits_df: DataFrame) -> DataFrame:
        schema = build_schema(splits_df.schema.toNullable(), header=TEXT, content=TEXT)
        return _repartition_for_parallelism(splits_df, "path", "start").mapInArrow(
            read_splits, schema
        )

    offsets = sequence(lit(0), col("file_bytes") - 1, lit(chunk_bytes).cast("long"))
    splits_df = list_files(spark, folder).select(
        col("source_file").alias("path"), "file_bytes", explode(offsets).alias("start")
    )
    newline_count = regexp_count("content", lit("\n")).cast("long")
    # Assign each chunk's line count to the next chunk, so a running sum gives its first line number.
    next_offset = col("start") + chunk_bytes
    non_final_chunks_df = with_content(splits_df.where(next_offset < col("file_bytes")))
    shifted_counts_df = non_final_chunks_df.select("path", next_offset, newline_count)
    line_counts_df = (
        splits_df.where("start = 0")
        .selectExpr("path", "start", "1L AS lines")
        .union(shifted_counts_df)
    )
    first_line = F.sum("lines").over(Window.partitionBy("path").orderBy("start"))
    numbered_splits_df = line_counts_df.select(
        "path", "start", first_line.alias("first_line")
    )
    return with_content(numbered_splits_df).drop("start")


def _repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive-to-process rows that Spark would otherwise keep in one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
