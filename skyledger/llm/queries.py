"""Run each text operator on the full tables in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from skyledger.llm import tables
from skyledger.llm.decontamination import decontaminate
from skyledger.llm.divergence import score_divergence, build_language_references
from skyledger.llm.jaccard_join import find_near_duplicates
from skyledger.llm.language_id import fit_language_model
from skyledger.llm.packing import pack_examples
from skyledger.llm.phrase_dedup import remove_repeated_phrases
from skyledger.llm.ranking import rank_quality
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from skyledger.llm.toxicity import fit_toxicity_model
from skyledger.llm.urls import Rule, filter_urls

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of the labels."""
    documents = tables.read(spark, data_dir, "documents")
    held_out = tables.held_out(5, 0)
    model = fit_toxicity_model(
        documents, tables.read_training_labels(spark, data_dir, "toxic", held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(documents).select("doc_id", held_out, "score", predicted)


def evaluate_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document's characters and common words resemble a corpus language."""
    documents = tables.read(spark, data_dir, "documents")
    return score_divergence(documents, build_language_references(documents))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, holding out 25% of the labels. Scores of 0.7 or higher pass."""
    documents = tables.read(spark, data_dir, "documents")
    held_out = tables.held_out(4, 2)
    ranked = rank_quality(
        documents, tables.read_training_labels(spark, data_dir, "quality", held_out)
    )
    predicted = col("kept").cast("int").alias("predicted")
    return ranked.select("doc_id", held_out, "score", predicted, "strength")


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to models trained from the rules."""
    return filter_urls(tables.read(spark, data_dir, "pages"), URL_RULES)


def measure_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-gram benchmark matches and summarize the matched items."""
    documents = tables.read(spark, data_dir, "documents")
    return decontaminate(documents, tables.read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and an 80% Jaccard threshold."""
    return find_near_duplicates(tables.read(spark, data_dir, "documents"))


def measure_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all repeated 200-byte substrings."""
    return remove_repeated_bytes(tables.read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def measure_repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for keeping only each 20-word phrase's first occurrence."""
    return remove_repeated_phrases(tables.read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out 25% of the documents."""
    documents = tables.read(spark, data_dir, "documents")
    held_out = tables.held_out(4, 2)
    predictions = fit_language_model(documents.filter(~held_out)).identify(documents)
    languages = array_join("mixture.lang", ",").alias("languages")
    return predictions.select("doc_id", held_out, "lang_pred", "score", languages)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's position."""
    documents = tables.read(spark, data_dir, "documents")
    return pack_examples(
        documents, tables.resolve_tokenizer_file(), tables.END_OF_DOCUMENT
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
