from __future__ import annotations

import random
from collections import Counter
from math import comb

import pytest

from hourbook.llm.quality import BASE_COUNTS, QualityRules, binomial_cdf
from tests.llm.support import EDGE_CASE_TEXTS, count_row_values, documents, prose

LABEL_SCHEMA = "doc_id bigint, quality int"


def compute_base_counts(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_noisy_text(seed: int, symbol_rate: float) -> str:
    """Generate synthetic text, appending a symbol to each word with probability `symbol_rate`."""
    rng = random.Random(seed)
    return " ".join(
        word + "#" * (rng.random() < symbol_rate) for word in prose(seed, 60).split()
    )


def test_counts_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    boundary_text = f"a b c d e {prose(1, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        "l\n \nl\n \nL\nl ",
        boundary_text,
        boundary_text + " x" * 6,
        make_noisy_text(1, 1),
    ]
    rows = [
        *enumerate([*texts, prose(2, 9), prose(2, 10), prose(3, 200_000)]),
        (None, boundary_text),
        (0, None),
    ]
    verdicts_df = QualityRules().verdicts(
        documents(spark, rows), spark.createDataFrame([], LABEL_SCHEMA)
    )

    expected = Counter()
    for doc_id, text in rows:
        counts = compute_base_counts(text)
        failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        expected[doc_id, *counts, failed, not failed] += 1
    assert (
        count_row_values(verdicts_df, "doc_id", *BASE_COUNTS, "base_failed", "kept")
        == expected
    )


def test_cutoffs_differ_by_stratum_and_generalize_to_unlabeled_documents(spark):
    # Symbol rates for (good, bad) texts. The classes overlap in "mixed", and "rare" has too few labels to certify cutoffs.
    rates = {
        "prose": (0.02, 0.4),
        None: (0.4, 0.95),
        "mixed": (0.3, 0.38),
        "rare": (0.0, 1.0),
    }
    cases = [(lang, i % 3 > 0, i < 900) for lang in rates for i in range(1500)]
    rows = [
        (i, make_noisy_text(i, rates[lang][not is_good]), lang)
        for i, (lang, is_good, _) in enumerate(cases)
    ]
    labels = [
        (i, int(is_good))
        for i, (lang, is_good, is_labeled) in enumerate(cases)
        if is_labeled and lang != "rare"
    ]
    labels += [(i, int(cases[i][1])) for i in range(4500, 4560)] * 9 + [
        (None, 1),
        (1, None),
        (2, 0),
    ]
    docs_df = documents(spark, rows + rows[4500:4560] * 9)
    rules = QualityRules()

    calibration_df = rules.calibrate(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    stratum_stats = {row.stratum: row for row in calibration_df.collect()}
    assert (
        "rare" not in stratum_stats
        and stratum_stats["prose"].cutoffs.symbols < stratum_stats[None].cutoffs.symbols
    )
    assert all(
        row.p_value == binomial_cdf(row.n_rejected, row.n_good, 0.05) <= 0.05 / 4
        for row in stratum_stats.values()
    )

    filtered_df = rules.keep(docs_df, calibration_df)
    retained_ids = {row.doc_id for row in filtered_df.select("doc_id").collect()}
    rejected_counts = Counter(
        case for i, case in enumerate(cases) if i not in retained_ids
    )
    assert filtered_df.columns == docs_df.columns
    assert all(rejected_counts[lang, True, False] <= 0.05 * 400 for lang in rates)
    assert (
        min(rejected_counts["prose", False, False], rejected_counts[None, False, False])
        >= 190
    )


@pytest.mark.parametrize(
    "successes, trials", [(0, 0), (0, 86), (3, 200), (40, 1000), (7, 7)]
)
def test_binomial_cdf_matches_exact_value(successes, trials):
    expected = (
        sum(comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1))
        / 20**trials
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(expected)


def test_empty_input_returns_no_verdicts(spark):
    assert (
        QualityRules()
        .verdicts(documents(spark, []), spark.createDataFrame([(1, 1)], LABEL_SCHEMA))
        .count()
        == 0
    )
