from __future__ import annotations

import re
from collections import Counter
from html import unescape

import duckdb
import pyarrow.parquet as pq
import pytest

from hourbook.llm import queries, statements
from hourbook.llm.quality import BASE_COUNTS
from tests.llm.support import count_row_values, make_document_table, prose


@pytest.fixture
def sql(sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
        )
        yield lambda statement: Counter(connection.sql(statement).fetchall())


def test_drop_common_lines_matches_sql(spark, sample_dir, sql):
    assert count_row_values(queries.drop_common_lines(spark, sample_dir), "*") == sql(
        statements.DROP_COMMON_LINES
    )


def test_quality_counts_match_sql_and_cutoffs_target_low_quality_documents(
    spark, sample_dir, sql
):
    verdicts_df = queries.evaluate_quality(spark, sample_dir)
    assert count_row_values(verdicts_df, "doc_id", *BASE_COUNTS, "base_failed") == sql(
        statements.BASE_QUALITY_COUNTS
    )
    labeled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = count_row_values(labeled_df, "quality", "kept")
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 0
    )


def test_unlabeled_corpus_falls_back_to_base_rules(spark, tmp_path):
    pq.write_table(
        make_document_table([(1, prose(1, 30)), (2, "too short")]),
        tmp_path / "documents.parquet",
    )
    assert set(
        count_row_values(
            queries.evaluate_quality(spark, str(tmp_path)), "doc_id", "kept"
        )
    ) == {(1, True), (2, False)}


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = Counter()
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>?", article)
        )
        expected[page["page_id"], "\n\n".join(filter(None, blocks))] += 1
    assert (
        count_row_values(queries.extract_articles(spark, sample_dir), "page_id", "text")
        == expected
    )
