"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, source mixing and tokenization.

Every stage but the last returns exactly the documents schema and drops any extra input columns. See each operator's
module for how nulls, ties and duplicate rows are handled. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hourbook.llm.corpus import SCHEMAS, read_labels, read_table
from hourbook.llm.pieces import PieceTokenizer
from hourbook.llm.queries import LINE_DEDUP, MIXTURE, QUALITY_RULES, SIMHASH
from hourbook.scale.checkpoints import new_scratch_dir
from hourbook.sources.tables import conform_to_schema


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules calibrated on the labels in `sf_dir`. Null and empty texts are dropped."""
    docs = _conform_to_documents(docs)
    return QUALITY_RULES.keep(
        docs, QUALITY_RULES.calibrate(docs, read_labels(spark, sf_dir))
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and recompute `n_chars`. Documents left empty are kept."""
    return _conform_to_documents(
        LINE_DEDUP.apply(_conform_to_documents(docs)).withColumn(
            "n_chars", length("text")
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Texts without words form one group."""
    return SIMHASH.deduplicate(_conform_to_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mixture. Each can appear up to three times with the same id."""
    return MIXTURE.take(_conform_to_documents(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether they decode back to the original text."""
    return PieceTokenizer().encode_and_verify(_conform_to_documents(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes a Parquet table under `output_dir`, by default a new directory on shared storage, and the next
    stage reads that table. Existing tables are never overwritten.
    """
    base_dir = output_dir or new_scratch_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}.parquet")
        docs = spark.read.parquet(f"{base_dir}/{name}.parquet")
    return docs


def _conform_to_documents(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, SCHEMAS["documents"])
