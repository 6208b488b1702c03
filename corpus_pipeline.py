"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("ngram_jaccard_join", stages.keep_one_per_group),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.cut_benchmark_passages),
    ("packing", stages.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `data_dir` and return the packed segments."""
    return stages.run_stages(spark, [stage for _, stage in STAGES], data_dir)
