"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir). All except `pack` return only the columns of the
`documents` table. Handling of nulls, ties and duplicate rows follows the underlying operator.
Empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from skyledger.llm import frames, tables
from skyledger.llm.decontamination import decontaminate
from skyledger.llm.jaccard_join import drop_near_duplicates
from skyledger.llm.packing import pack_examples
from skyledger.llm.ranking import drop_low_quality
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from skyledger.llm.tables import DOCUMENT_COLUMNS

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_PASSTHROUGH_COLUMNS = ("lang", "source", "n_chars")


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    labels = tables.read_training_labels(
        spark, data_dir, "quality", tables.held_out(4, 2)
    )
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS), labels)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all passages of at least 200 bytes that occur more than once."""
    return _to_trimmed_documents(
        remove_repeated_bytes(docs, carry=_PASSTHROUGH_COLUMNS), "n_removed"
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all passages that match ten consecutive words of a benchmark item."""
    benchmark = tables.read(spark, data_dir, "benchmark")
    return _to_trimmed_documents(
        decontaminate(docs, benchmark, carry=_PASSTHROUGH_COLUMNS), "n_hit"
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token ids and position."""
    chunks = pack_examples(
        docs, tables.resolve_tokenizer_file(), tables.END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Apply `stages` to the documents in `data_dir`, materializing the output of each stage."""
    docs = tables.read(spark, data_dir, "documents")
    with frames.scratch_tables(spark) as store_temp:
        for stage in stages[:-1]:
            docs = store_temp(stage(spark, docs, data_dir))
        return frames.store(stages[-1](spark, docs, data_dir))


def _to_trimmed_documents(df: DataFrame, removed_count_col: str) -> DataFrame:
    """Replace `text` with `kept_text`, dropping documents that trimming left empty or blank."""
    is_trimmed = col(removed_count_col) > 0
    return (
        df.filter(~is_trimmed | col("kept_text").rlike(r"\S"))
        .withColumn("text", col("kept_text"))
        .withColumn(
            "n_chars", when(is_trimmed, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )
