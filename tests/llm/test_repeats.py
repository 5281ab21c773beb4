from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from hourbook.llm.repeats import RepeatRemover
from hourbook.llm.suffix_sort import SuffixArray
from hourbook.scale.bounds import BROADCAST_LIMIT_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_distinct_documents,
    get_physical_plan,
    prose,
)


def brute_force_substring_dedup(rows: list[tuple], length: int) -> Counter:
    seen, outcomes = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        data = text.encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(data[start : start + length])
        span_bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        outcomes[doc_id, text] = (
            doc_id,
            len(data),
            tuple(zip(span_bounds[::2], span_bounds[1::2])),
            kept_bytes,
        )
    return Counter(outcomes[doc_id, text or ""] for doc_id, text in rows)


def collect_outcomes(df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


def make_overlapping_corpus() -> list[tuple]:
    rng = random.Random(1)
    passages = [prose(seed, 70) for seed in range(4)]

    def sample_excerpt() -> str:
        start = rng.randrange(200)
        return rng.choice(passages)[
            start : start + rng.choice([40, 85, 92, 99, 100, 101, 250])
        ]

    texts = [
        f"{prose(seed, 9)} {sample_excerpt()} {prose(-seed, 3)}{sample_excerpt()}"
        for seed in range(10, 90)
    ]
    unique = "".join(rng.choices("abcdefgh", k=200))
    long_text = prose(5, 25_000)
    texts += [
        unique[:100],
        unique[:100],
        unique[:99],
        unique[100:150],
        unique[150:],
        unique[100:],
        "ab" * 40_000,
    ]
    texts += [
        long_text + passages[0] + long_text[58_000:62_000],
        "".join(rng.choices(["a" * 30, "b"], k=200)),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        *rows[:3],
        (None, passages[1]),
        (None, prose(6, 50)),
        (rows[0][0], prose(6, 50) * 2),
    ]


@pytest.mark.parametrize(
    "length, max_segments, broadcast_bytes",
    [(100, 1000, 2**26), (100, 3, 0), (17, 20, 2**26)],
)
def test_spans_match_brute_force(
    spark, configure, length, max_segments, broadcast_bytes
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_bytes})
    rows = make_overlapping_corpus()
    assert collect_outcomes(
        RepeatRemover(length, max_segments).apply(documents(spark, rows))
    ) == brute_force_substring_dedup(rows, length)


@pytest.mark.parametrize("deliveries", [1, 1_500])
def test_texts_are_shuffled_once_unless_doc_id_is_skewed(spark, configure, deliveries):
    configure({BROADCAST_LIMIT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [(1, prose(1, 40)), (2, prose(2, 40)), *[(3, prose(1, 60))] * deliveries]
    result_df = RepeatRemover().apply(documents(spark, rows))
    plan_above_cache, cache_scan, _ = get_physical_plan(result_df).partition(
        "InMemoryTableScan"
    )
    assert (bool(cache_scan), "Exchange" in plan_above_cache) == (
        deliveries == 1,
        deliveries > 1,
    )
    assert collect_outcomes(result_df) == brute_force_substring_dedup(rows, 100)
    spark.catalog.clearCache()


@pytest.mark.parametrize("seed", range(6))
def test_deep_shallow_suffix_sort_is_stable(seed):
    rng, depth = random.Random(seed), 60
    text = b"".join(
        rng.choices([b"\x00" * 21, b"\xff", b"a", b"abcdefghijklmnopqrstuvwxyz"], k=300)
    )
    starts = np.array(rng.choices(range(len(text) - depth + 1), k=3000))
    buckets = np.array(rng.choices(range(1 + seed), k=len(starts)))
    keys = [
        (bucket, text[start : start + depth]) for bucket, start in zip(buckets, starts)
    ]

    suffixes = SuffixArray(text, starts, buckets, depth)
    expected_order = sorted(range(len(keys)), key=keys.__getitem__)
    assert suffixes.order.tolist() == expected_order
    assert suffixes.is_head.tolist() == [True] + [
        keys[a] != keys[b] for a, b in zip(expected_order, expected_order[1:])
    ]


def test_empty_input_returns_no_rows(spark):
    assert RepeatRemover().apply(documents(spark, [])).count() == 0
