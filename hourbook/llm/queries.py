"""Predefined queries that each apply one operator, with production settings, to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, length, lower, lpad, sha2

from hourbook.llm.corpus import read_labels, read_table, text_or_empty
from hourbook.llm.html_extraction import (
    extract_text,
    learn_weights,
    label_pages_from_markup,
)
from hourbook.llm.line_dedup import LineDedup
from hourbook.llm.mixing import Mixture
from hourbook.llm.pieces import PieceTokenizer
from hourbook.llm.quality import BASE_COUNTS, QualityRules
from hourbook.llm.repeats import RepeatRemover
from hourbook.llm.simhash import SimHash
from hourbook.llm.surrogates import replace_entities

QUALITY_RULES = QualityRules(stratum="lang", max_false_rejection=0.05, error_level=0.05)
LINE_DEDUP = LineDedup(min_documents=10, keep_first=False, min_chars=1)
SIMHASH = SimHash(shingle_words=3, max_distance=2)
MIXTURE = Mixture(weights=(5, 2, 1), budget=1.0, max_epochs=3.0)
REPEAT_REMOVER = RepeatRemover(length=100)


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's word allocation in a data mixture whose source weights cycle through 5, 2 and 1."""
    return MIXTURE.allot(read_table(spark, sf_dir, "documents"))


def drop_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and return line counts and a hash of the remaining text."""
    deduplicated = LINE_DEDUP.apply(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def tokenize_documents(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    return PieceTokenizer(model_path).encode_and_verify(
        read_table(spark, sf_dir, "documents")
    )


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (edges: Hamming distance <= 2)."""
    groups = SIMHASH.groups(read_table(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def replace_personal_data(
    spark: SparkSession, sf_dir: str, key: str | None = None
) -> DataFrame:
    """Replace PII and secrets in each document with surrogate values."""
    return replace_entities(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), key
    )


def evaluate_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and quality filter result, using per-language cutoffs calibrated on the labels."""
    results = QUALITY_RULES.verdicts(
        read_table(spark, sf_dir, "documents"), read_labels(spark, sf_dir)
    )
    return results.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "failed_rules")


def extract_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights learned from pages whose markup identifies the article."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = extract_text(pages, learn_weights(label_pages_from_markup(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first occurrence, and summarize each document's result."""
    return REPEAT_REMOVER.apply(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
