"""Operations on ordered rows that avoid moving a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
)

from skyledger.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_counted,
)

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a zero-based row index in the given sort order.

    Rows are range-partitioned, indexed within their partition and offset by the row count of the
    preceding partitions. The sorted data is checkpointed because range boundaries are sampled.
    """
    observation = Observation()
    sorted_df = materialize(
        df.orderBy(*order_by)
        .withColumn(index_col, monotonically_increasing_id())
        .observe(
            observation, F.max(shiftright(index_col, _ROW_BITS)).alias("last_range")
        )
    )
    if not observation.get["last_range"]:
        return sorted_df

    sorted_df = sorted_df.withColumn("_range", shiftright(index_col, _ROW_BITS))
    partition_offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    # One row per shuffle partition.
    offsets = (
        sorted_df.groupBy("_range")
        .count()
        .select("_range", partition_offset.alias("_offset"))
    )
    row_index = col("_offset") + col(index_col) % (1 << _ROW_BITS)
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, row_index.alias(index_col)
    )


def with_trailing_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    aggregates: dict[str, Column],
    block_size: int = 100_000,
) -> DataFrame:
    """Add `aggregates` computed over up to `lookback` preceding rows in each row's group.

    A plain window would sort each group in one task. Instead, groups are split into overlapping
    blocks, each including a copy of the last `lookback` rows of the previous block.
    """
    indexed = with_row_index(df, [*group_by, *order_by], "_position")
    primary_block = floor(col("_position") / block_size)
    last_block = floor((col("_position") + lookback) / block_size)
    trailing_window = (
        Window.partitionBy("_block", *group_by)
        .orderBy("_position")
        .rowsBetween(-lookback, -1)
    )
    return (
        indexed.withColumn("_block", explode(sequence(primary_block, last_block)))
        .withColumns(
            {
                name: aggregate.over(trailing_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(col("_block") == primary_block)
        .drop("_block", "_position")
    )


def keep_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest records per `keys` by `order_by`; none of these columns may be null.

    Only those columns are used to select the records, so large columns such as file contents are
    not shuffled as long as the selected keys are few enough to broadcast.
    """
    latest = df.groupBy(*keys).agg(F.max(struct(*order_by)).alias("newest"))
    latest_keys = broadcast_if_small(
        *materialize_counted(latest.select(*keys, "newest.*"))
    )
    return df.join(latest_keys, [*keys, *order_by], "left_semi").select(*df.columns)
