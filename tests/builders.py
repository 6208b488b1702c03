"""Builders for small test inputs. All airlines, airports and aircraft are fictional."""

import csv
import io
import zipfile
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import BRONZE, FILING
from skyledger.sources.tables import TABLES, create_local_df


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def flight(day: str = "2025-01-15", **changes) -> dict:
    """Build a valid bronze row for a flight on `day`, ingested under that month, then apply `changes`."""
    flight_date = date.fromisoformat(day)
    return {
        **dict.fromkeys(BRONZE.names),
        "year": flight_date.year,
        "month": flight_date.month,
        "dayofmonth": flight_date.day,
        "dayofweek": flight_date.isoweekday(),
        "flightdate": flight_date,
        "reporting_airline": "X1",
        "tail_number": "T1",
        "flight_number": 1,
        "origin": "AAA",
        "origincityname": "Alder, AL",
        "originstatename": "Alderland",
        "dest": "BBB",
        "destcityname": "Birch, BI",
        "deststatename": "Birchland",
        "crsdeptime": 700,
        "deptime": 705,
        "depdelay": 5.0,
        "deptimeblk": "0700-0759",
        "taxiout": 10.0,
        "taxiin": 5.0,
        "crsarrtime": 830,
        "arrtime": 830,
        "arrdelay": 0.0,
        "cancelled": 0.0,
        "diverted": 0.0,
        "crselapsedtime": 90.0,
        "actualelapsedtime": 85.0,
        "airtime": 70.0,
        "distance": 400.0,
        "source_file": month_file_path(day[:7]),
        "ingest_year": day[:4],
        "ingest_month": day[5:7],
        "ingested_at": utc(2025, 12, 1),
        **changes,
    }


def cancelled_flight(day: str = "2025-01-15", **changes) -> dict:
    null_fields = dict.fromkeys(
        ["deptime", "depdelay", "arrtime", "arrdelay", "airtime"]
    )
    return flight(
        day, **{**null_fields, "cancelled": 1.0, "cancellationcode": "A", **changes}
    )


def bronze_rows(spark: SparkSession, flights: Iterable[dict]) -> DataFrame:
    return create_local_df(spark, list(flights), BRONZE)


def month_file_path(year_month: str, feed: str = "main") -> str:
    year, month = year_month.split("-")
    return f"year={year}/month={month}/{feed}_flights_{year}_{month}.csv"


def csv_text(flights: Iterable[dict], columns: Iterable[str] = FILING.names) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, list(columns), extrasaction="ignore", lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(flights)
    return buffer.getvalue()


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def land(folder: str, path: str, text: str) -> None:
    target = local_path(folder) / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(text.encode())


def list_parquet_files(location: str) -> set[Path]:
    """Return the paths of a table's Parquet files. Spark never reuses a file name."""
    return set(local_path(location).rglob("*.parquet"))


def archive(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, text in members.items():
            zip_file.writestr(name, text)
    return buffer.getvalue()


def download_record(
    download_id: int, month: str, payload: bytes | None, **changes
) -> dict:
    return {
        "download_id": download_id,
        "feed": "main",
        "year": month[:4],
        "month": month[5:],
        "fetched_at": utc(2025, 12, 1),
        "http_status": 200,
        "error_kind": None,
        "payload": payload,
        **changes,
    }


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def create_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Create a data directory with the given rows per table. Unspecified tables are empty."""
    for name, schema in TABLES.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, nulls first, or as scalars if a single column is requested."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row counts of the non-empty partitions, in ascending order."""
    partition_ids_df = df.select(spark_partition_id().alias("task"))
    return values(partition_ids_df.groupBy("task").count(), "count")
