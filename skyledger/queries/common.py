"""Input helpers and SQL fragments shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import rules
from skyledger.operators.ordering import keep_latest_records
from skyledger.plans.lake import Lake
from skyledger.schemas import FILING, FLIGHT_KEY
from skyledger.sources import landing
from skyledger.sources.scratch import new_workspace
from skyledger.sources.tables import read_table

# Default as-of date that queries use to determine which data is due.
RUN_DATE = date(2026, 2, 16)

LOAD_MONTH = "ingest_year || '-' || ingest_month"
OPERATED = "cancelled = 0 AND diverted = 0"
FILING_COLUMNS = ", ".join(FILING.names)
KEY_COLUMNS = ", ".join(FLIGHT_KEY)
HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_KEY)


def ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded to two decimals, with ties rounded away from zero."""
    return f"round(100 * ({numerator})::DOUBLE / nullif({denominator}, 0)) / 100"


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded to two decimals."""
    return ratio_sql(f"100 * ({numerator})", denominator)


def count_sql(condition: str) -> str:
    """Build SQL that counts the rows matching `condition`."""
    return f"count(*) FILTER ({condition})"


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze rows from `data_dir`."""
    return read_table(spark, data_dir, "flights_raw")


def read_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze rows from `data_dir` and add their rejection reasons."""
    return rules.score(read_bronze(spark, data_dir))


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze rows from `data_dir` that pass validation."""
    return rules.clean_rows(read_bronze(spark, data_dir))


def read_latest_files(
    spark: SparkSession, data_dir: str, table: str = "landing_files"
) -> DataFrame:
    """Read the latest version of each landed file recorded in `table`."""
    return keep_latest_records(
        read_table(spark, data_dir, table), ["path"], ["modified_at"]
    )


def create_empty_lake(spark: SparkSession, by_header: bool = False) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(spark, new_workspace(spark, "lake"), by_header=by_header)


def create_lake_with_landing(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and restore its landing directory from the `landing_files` table."""
    lake = create_empty_lake(spark)
    landing.write_files(read_latest_files(spark, data_dir), lake.landing)
    return lake


def create_lake_with_feeds(spark: SparkSession, data_dir: str) -> Lake:
    """Like `create_lake_with_landing`, but for mixed-schema feeds, mapping columns by header."""
    lake = create_empty_lake(spark, by_header=True)
    landing.write_files(read_latest_files(spark, data_dir, "feed_files"), lake.landing)
    return lake


def read_landed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landing directory and read its files as text chunks for the file audits."""
    return landing.read_chunks(spark, create_lake_with_landing(spark, data_dir).landing)


_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "string": ".+",
}


def try_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts `expr` to `data_type`, or yields null if the value is malformed."""
    return f"try_cast(if(regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}'), {expr}, NULL) AS {data_type})"


def file_lines_sql(table: str, by_header: bool = False) -> str:
    """Build SQL that parses each file version's header and non-blank lines into typed fields."""
    typed_fields = []
    for position, field in enumerate(FILING, start=1):
        field_index = f"list_position(names, '{field.name}')" if by_header else position
        cast_expr = try_cast_sql(
            f"fields[{field_index}]", field.dataType.simpleString()
        )
        typed_fields.append(f"{cast_expr} AS {field.name}")
    return rf"""
    SELECT *, {", ".join(typed_fields)}, path AS source_file,
      nullif(regexp_extract(path, 'year=([0-9]{{4}})', 1), '') AS ingest_year,
      nullif(regexp_extract(path, 'month=([0-9]{{2}})', 1), '') AS ingest_month
    FROM (
      SELECT *, {_split_fields_sql("line")} AS fields
      FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
          SELECT *, {_split_fields_sql("lower(lines[1])")} AS names
          FROM (
            SELECT path, modified_at,
              regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines,
              row_number() OVER (PARTITION BY path ORDER BY modified_at)::INT AS version,
              modified_at = max(modified_at) OVER (PARTITION BY path) AS is_newest
            FROM {table})))
      WHERE regexp_matches(line, '[^\x00-\x20]'))
    """


def _split_fields_sql(line: str) -> str:
    return f"""[
      if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
      FOR field IN regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ]"""
