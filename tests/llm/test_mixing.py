from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from hourbook.llm.mixing import Mixture
from tests.llm.support import EDGE_CASE_TEXTS, count_row_values, documents, prose


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def test_sources_meet_redistributed_targets_with_full_and_partial_epochs(
    spark, many_slices
):
    doc_counts = {"Z": 3, "a": 400, "b": 30, "c": 42, "é": 60, None: 25}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(i, prose(i, 5 + i % 20), "en", source) for i, source in enumerate(sources)]
    rows += [(None, text, None, "b") for text in EDGE_CASE_TEXTS] + [
        rows[10],
        (900, None, "en", "wordless"),
    ]
    docs_df = documents(spark, rows)
    mixture = Mixture((5, 2, 1))
    allocations = mixture.allot(docs_df).collect()

    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert (
        len(allocations) == len(rows)
        and targets["Z"] == 3 * sizes["Z"]
        and targets["c"] == 3 * sizes["c"]
    )
    for source, target in targets.items():
        source_rows = [row for row in allocations if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 15
        assert all(
            row.copies - target // sizes[source] in (0, 1)
            for row in source_rows
            if row["size"]
        )
    assert all(
        row.taken == row.copies * row["size"] <= 3 * row["size"] for row in allocations
    )

    mixed_df = mixture.take(docs_df.repartition(5))
    assert mixed_df.columns == docs_df.columns
    assert count_row_values(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in allocations for _ in range(row.copies)
    )


def test_sampling_is_weighted_by_quality_and_excludes_unlisted_sources(spark):
    rows = [(i, "same size", "en", "web" if i < 3000 else "spam") for i in range(4000)]
    quality = expr("CASE doc_id % 3 WHEN 0 THEN 4 WHEN 1 THEN 1 END")
    sampled_rows = (
        Mixture({"web": 1}, budget=0.1, quality=quality)
        .allot(documents(spark, rows))
        .filter("taken > 0")
        .collect()
    )
    counts_by_tier = Counter(row.doc_id % 3 for row in sampled_rows)
    assert len(sampled_rows) == 400 and {row.source for row in sampled_rows} == {"web"}
    assert 2.5 < counts_by_tier[0] / counts_by_tier[1] < 5 and counts_by_tier[2] == 0


def test_empty_input_returns_empty_mixture(spark):
    assert Mixture((5, 2, 1)).allot(documents(spark, [])).count() == 0
