from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    count_row_values,
    make_document_table,
    documents,
    prose,
)


def write_tables(data_dir: Path, rows: list[tuple], labels: dict[int, int]) -> str:
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    good_rows = [
        (i, f"{prose(i, 40)}\nShare this page", "en", f"site {i % 2}")
        for i in range(300)
    ]
    noisy_rows = [
        (i, prose(i, 40).replace(" ", "### "), "en", "site 0") for i in range(300, 330)
    ]
    duplicate_rows = [
        (400 + i, good_rows[0][1].replace(" ", " " * i, 1), "en", "site 1")
        for i in range(1, 4)
    ]
    labels = {row[0]: int(row in good_rows) for row in good_rows + noisy_rows[:20]}
    data_dir = write_tables(
        tmp_path,
        good_rows + noisy_rows + duplicate_rows + [(500, None), (501, "too short")],
        labels,
    )

    tokens_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    filtered, line_deduped, near_deduped, mixed, _ = (
        pq.read_table(f"{data_dir}/out/{name}.parquet").to_pylist()
        for name, _ in corpus_pipeline.STAGES
    )
    assert sorted(row["doc_id"] for row in filtered) == [
        row[0] for row in good_rows + duplicate_rows
    ]
    assert len(line_deduped) == len(filtered)
    assert all(
        "Share" not in row["text"] and row["n_chars"] == len(row["text"])
        for row in line_deduped
    )
    assert sorted(row["doc_id"] for row in near_deduped) == list(range(300))
    assert Counter(row["source"] for row in mixed) == {
        "site 0": round(300 * 5 / 7),
        "site 1": round(300 * 2 / 7),
    }
    assert count_row_values(tokens_df, "doc_id", "round_trip") == Counter(
        (row["doc_id"], True) for row in mixed
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1, 30)),
        (20, prose(2, 30)),
        (20, prose(2, 30)),
        (20, prose(3, 20_000)),
    ]
    result_df = stage(
        spark, documents(spark, rows), write_tables(tmp_path, [], {20: 1})
    )
    expected_counts = {
        "quality_rules": 4,
        "line_dedup": 12,
        "simhash_near_dedup": 8,
        "mix_sources": 8,
        "sentencepiece": 12,
    }
    assert len(result_df.collect()) == expected_counts[name]
    assert result_df.columns == DOCUMENT_SCHEMA.names or name == "sentencepiece"


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], {})).count() == 0
