"""Corpus table schemas, readers and the document key shared by all operators.

Ids may be null or duplicated, so a document is keyed by its id and a hash of its text. Rows with the same key are
duplicates of one document. Documents are ordered by id, nulls last, and then by text hash.

Operators compute their results on narrow rows and join them back to the caller's rows with `join_document_results`.
This keeps text out of most shuffles and avoids name collisions with the caller's other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from hourbook.scale.bounds import broadcast_if_small
from hourbook.scale.checkpoints import materialize
from hourbook.scale.joins import join_null_safe
from hourbook.sources.tables import SourceTable, conform_to_schema, create_empty_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_KEY = ["doc_id", "text_hash"]

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `directory` and conform it to its schema in `SCHEMAS`."""
    return conform_to_schema(
        spark.read.parquet(f"{directory}/{name}.parquet"), SCHEMAS[name]
    )


def read_labels(spark: SparkSession, directory: str) -> DataFrame:
    """Read the labels table from `directory`, or return an empty DataFrame if it does not exist."""
    has_labels = SourceTable(
        spark, f"{directory}/labels.parquet", SCHEMAS["labels"]
    ).exists()
    return (
        read_table(spark, directory, "labels")
        if has_labels
        else create_empty_df(spark, SCHEMAS["labels"])
    )


def text_or_empty(column: str = "text") -> Column:
    """Return `column` with nulls replaced by the empty string."""
    return coalesce(column, lit(""))


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns, derived from `doc_id` and `text`."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def document_order() -> list[Column]:
    """Return the sort key for rows with the `DOCUMENT_KEY` columns, placing null ids last."""
    return [col("doc_id").isNull().alias("is_unnumbered"), *map(col, DOCUMENT_KEY)]


def join_document_results(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Nest each row of `docs_df` in the struct `row` and join `results_df`, which must be unique on `DOCUMENT_KEY`."""
    keyed_df = docs_df.select(struct("*").alias("row"), *document_key())
    return join_null_safe(
        keyed_df, broadcast_if_small(materialize(results_df)), DOCUMENT_KEY, how
    )
