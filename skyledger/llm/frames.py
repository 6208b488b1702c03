"""Spark helpers for the text operators: size-limited batches, row keys and intermediate tables."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import sizes_to_offsets, run_offsets
from skyledger.session import unless_configured
from skyledger.sources import sinks
from skyledger.sources.scratch import new_workspace

Columns = dict[str, np.ndarray | pa.Array | list]
Store = Callable[[DataFrame], DataFrame]

# Process text in slices small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 17
SLICE_ROWS = 1 << 10

ROW_KEY = ["id", "variant"]
MISSING_ID = 2**63 - 1

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def with_row_key(
    documents: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select a non-null `ROW_KEY`, a `row` struct and binary `text`.

    The key sorts by doc_id, nulls last. `variant` distinguishes different texts with the same id.
    `row` nests `doc_id` and `passthrough_cols` to avoid name collisions with operator columns.
    """
    text = col("text").cast("string").cast("binary")
    return documents.select(
        coalesce(col("doc_id").cast("long"), lit(MISSING_ID)).alias("id"),
        F.hash(text).alias("variant"),
        struct("doc_id", *passthrough_cols).alias("row"),
        text.alias("text"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of on every call of a Spark lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def join_findings(rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join arrays of findings, one row per `ROW_KEY`, onto the output of `with_row_key`.

    Findings are never broadcast: repetitive arrays compress so well that file size does not bound
    their in-memory size.
    """
    return rows.join(findings.hint("merge"), ROW_KEY, "left")


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a new table in shared storage so that they survive executor loss."""
    return _write(rows, new_workspace(rows.sparkSession, "text"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a `store` function for large intermediate results, and delete its tables on exit."""
    table_paths = []

    def write_scratch_table(rows: DataFrame) -> DataFrame:
        table_paths.append(new_workspace(spark, "text"))
        return _write(rows, table_paths[-1])

    try:
        yield write_scratch_table
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, table_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write(rows: DataFrame, path: str) -> DataFrame:
    with unless_configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return sinks.create_table(rows, path)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows` rows and `max_bytes` of `text`.

    A row whose text exceeds `max_bytes` gets its own slice.
    """
    for batch in batches:
        for start, end in _iter_slice_bounds(_text_offsets(batch), max_bytes, max_rows):
            yield batch.slice(start, end - start)


def _text_offsets(batch: pa.RecordBatch) -> np.ndarray:
    if "text" not in batch.schema.names:
        return np.arange(len(batch) + 1)
    return sizes_to_offsets(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())


def _iter_slice_bounds(
    offsets: np.ndarray, max_size: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        end = min(max(end, start + 1), start + max_rows)
        yield start, end
        start = end


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields dicts of column name to values."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            arrays = [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Workers are reused across tasks and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    keep: Sequence[str] = (),
    **slice_limits: int,
) -> DataFrame:
    """Apply `func` to each slice from `iter_text_slices`.

    Columns in `keep` are passed through, which requires `func` to return one row per input row.
    """
    fields = [*rows.select(*keep).schema.toNullable(), *StructType.fromDDL(schema)]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches, **slice_limits):
            yield {name: batch[name] for name in keep} | func(batch)

    return map_batches(rows, process_partition, StructType(fields))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Call `func` with batches of complete, sorted groups and the offsets of those groups.

    Unlike `applyInArrow`, this has negligible per-group overhead. The caller must limit group size.
    """

    def process_groups(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        for first, last in _iter_slice_bounds(
            _text_offsets(batch)[offsets], SLICE_BYTES, len(offsets)
        ):
            start, end = offsets[first], offsets[last]
            yield func(
                batch.slice(start, end - start), offsets[first : last + 1] - start
            )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = []
        for batch in batches:
            batch = pa.concat_batches([*pending_group, batch])
            offsets = run_offsets(*columns_to_numpy(batch, *keys))[:-1]
            yield from process_groups(batch, offsets)
            pending_group = [batch.slice(offsets[-1])]
        for batch in pending_group:
            yield func(batch, np.array([0, len(batch)]))

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )
