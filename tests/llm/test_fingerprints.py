from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from hourbook.llm.fingerprints import BottomK, sketch_to_hex
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, text_hash

SKETCHES = BottomK(size=256)


def shingles(text: str | None) -> set[int]:
    words = [word.decode() for word in (text or "").encode().lower().split()]
    starts = range(max(len(words) - 4, bool(words)))
    return {
        text_hash(" ".join(words[start : start + 5])) % 2**64 >> 1 for start in starts
    }


def compare_sketches(spark, pairs: list[tuple]) -> list:
    pairs_df = spark.createDataFrame(pairs, "first string, second string").coalesce(1)
    first, second = col("first"), col("second")
    sketches_df = pairs_df.select(
        SKETCHES.sketch(first).alias("first"), SKETCHES.sketch(second).alias("second")
    )
    return sketches_df.select(
        SKETCHES.resemblance(first, second),
        SKETCHES.containment(first, second),
        SKETCHES.distinct_count(first),
        SKETCHES.merge(first, second),
    ).collect()


def test_sketch_holds_bottom_k_hashes_and_merges_exactly_by_group(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 50),
        prose(1, 50),
        prose(2, 900),
        prose(3, 200_000),
    ]
    rows = [
        (None, text, "en", [None, "a", "b"][min(i, 1) * (1 + i % 2)])
        for i, text in enumerate(texts)
    ]
    sketches_df = documents(spark, rows).withColumn(
        "sketch", SKETCHES.sketch(col("text"))
    )
    for text, sketch, sketch_hex in sketches_df.select(
        "text", "sketch", sketch_to_hex(col("sketch"))
    ).collect():
        assert sketch == sorted(shingles(text))[:256] and sketch_hex == "".join(
            f"{value:016x}" for value in sketch
        )

    merged = dict(SKETCHES.merge_by(sketches_df, ["source"]).collect())
    for source in (None, "a", "b"):
        assert (
            merged[source]
            == sorted(
                set().union(*(shingles(row[1]) for row in rows if row[3] == source))
            )[:256]
        )


def test_estimates_are_exact_for_short_texts_and_approximate_for_long_texts(spark):
    words = prose(1, 9000).split()
    slice_bounds = [
        (0, 40, 20, 90),
        (0, 200, 100, 300),
        (0, 6000, 3000, 9000),
        (1000, 4000, 0, 9000),
        (0, 999, 5000, 9000),
    ]
    pairs = [
        (" ".join(words[a:b]), " ".join(words[c:d])) for a, b, c, d in slice_bounds
    ]
    for (resemblance, containment, count, merged), pair in zip(
        compare_sketches(spark, pairs), pairs
    ):
        first, second = map(shingles, pair)
        tolerance = 0.1 if len(first) >= 256 else 1e-9
        assert resemblance == pytest.approx(
            len(first & second) / len(first | second), abs=tolerance
        )
        assert containment == pytest.approx(
            len(first & second) / len(first), abs=tolerance
        )
        assert count == pytest.approx(len(first), rel=2 * tolerance)
        assert merged == sorted(first | second)[:256]


def test_empty_texts_and_tables(spark):
    estimates = [
        row[:3]
        for row in compare_sketches(spark, [(None, ""), ("", "word"), ("word", None)])
    ]
    assert estimates == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]
    assert documents(spark, []).select(SKETCHES.sketch(col("text"))).collect() == []
