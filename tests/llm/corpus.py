"""Small test corpora. All text is synthetic, including the toxic and low-quality samples."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with columns the operators create.
CONFLICTING_COLUMNS = """id variant row score label features kept words rest classes nearest spans
    start size set content count rule verdict host log_ratio prompt ids n_words passages""".split()

_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
SYLLABLES = {
    "aa": "ka lo mi nu te sa".split(),
    "bb": "brü schö wex zug pfi dor".split(),
    "cc": "жи вод стра ня ку мер".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate words of one to four syllables. Short words recur often, as in natural language."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_edge_case_rows(
    first_id: int = 9_000,
) -> list[tuple[int | None, str | None]]:
    """Generate null, empty, blank, periodic and very long texts, null and duplicate IDs, and duplicate rows."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 70)
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "x",
        "\0 é 😀\u00a0İ",
        "a" * 3_000,
        "ab " * 900,
        duplicate_text,
    ]
    rows = list(enumerate([*texts, generate_text(rng, 40_000)], first_id))
    duplicate_id_rows = [
        (first_id + 50, generate_text(rng, 60)),
        (first_id + 50, generate_text(rng, 61)),
    ]
    return [
        *rows,
        rows[7],
        *duplicate_id_rows,
        (None, duplicate_text),
        (None, None),
        (-5, generate_text(rng, 30)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from rows of doc_id, text and optional lang, adding all `CONFLICTING_COLUMNS`."""
    records = [dict(zip(_DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, _DOCUMENTS_SCHEMA))
    return with_conflicting_columns(df).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_cols = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_cols, lit("?")))


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))
    )


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, doc_id="int64", label="int32")


def read_table_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in `data_dir` as row tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, ignoring order and counting duplicates."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))
