"""Read the text tables in a data directory and split their rows into training and held-out sets."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds`. Null ids belong to no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_held_out: Column
) -> DataFrame:
    """Read `doc_id` and `label_col` (as `label`) from the labels table, excluding held-out rows."""
    labels = read(spark, data_dir, "labels")
    return labels.filter(~is_held_out).select("doc_id", col(label_col).alias("label"))


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
