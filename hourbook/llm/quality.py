"""Quality filters calibrated to bound the false rejection rate (Learn then Test; Angelopoulos et al., 2021).

Fixed base rules reject very short or highly repetitive texts. Every other rule has a cutoff per stratum, such as a
language. A third of the labelled texts is used to fit candidate cutoff sets, from conservative to aggressive. The rest
form a holdout on which each candidate is evaluated with an exact binomial test. A stratum's candidates are tested in
that fixed sequence, and the error level is split equally across strata (Bonferroni correction). So with probability
1 - `error_level`, no stratum rejects more than `max_false_rejection` of the good texts that pass the base rules. If a
stratum has too few labels to establish this bound, only the base rules apply.

Edge cases: null text has no words and fails the base rules. A null stratum is treated like any other. Labelled texts
are deduplicated, and null or conflicting labels are ignored. A value equal to its cutoff passes. Every input row
produces an output row, and an empty table returns an empty result.
"""

from __future__ import annotations

import operator
import string
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lead,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    when,
)

from hourbook.llm.batches import make_arrow_udf, is_duplicated
from hourbook.llm.corpus import WHITE_SPACE, document_key, text_or_empty
from hourbook.llm.shingles import shingle_hashes
from hourbook.scale.bounds import broadcast_if_small
from hourbook.scale.checkpoints import materialize
from hourbook.scale.joins import join_null_safe

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNTS = [*BASE_COUNTS, "n_lines", "n_capitals", "n_non_letters"]

# Each rule's signal lies between 0 and 1, and higher is worse.
RULES = {
    "symbols": "n_symbols / word_chars",
    "non_letters": "n_non_letters / word_chars",
    "capitals": "n_capitals / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "short_words": "n_words / word_chars",
    "long_words": "1 - n_words / word_chars",
}

# For each candidate, the minimum number of standard deviations its cutoffs must lie above the mean of the good texts.
# Short texts cause heavy tails and a failed test ends the sequence, so the first level is very conservative.
_CAUTION_LEVELS = [40, 20, 10, 5, 3, 2, 0]
_LEVELS = 500

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARS = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Document quality filter with cutoffs calibrated per stratum.

    Documents need `doc_id`, `text` and the column named by `stratum`. Labels need `doc_id` and `quality` (0 or 1).
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    error_level: float = 0.05

    def verdicts(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each row's `COUNTS`, `base_failed` and `kept` flags, and `failed_rules` (excluding base rules)."""
        metrics = materialize(self._measure(docs, *document_key()))
        evaluated = _apply_rules(metrics, self._certify(metrics, labels))
        return evaluated.select(
            "doc_id", *COUNTS, "base_failed", "kept", "failed_rules"
        )

    def calibrate(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each certified `stratum` with its `cutoffs` and test results: `n_good`, `n_rejected` and `p_value`."""
        labelled = docs.join(
            broadcast_if_small(labels.select("doc_id")), "doc_id", "left_semi"
        )
        return self._certify(
            materialize(self._measure(labelled, *document_key())), labels
        )

    def keep(self, docs: DataFrame, calibration: DataFrame) -> DataFrame:
        """Filter `docs` in a single pass using the result of `calibrate`, returning passing rows unchanged."""
        return (
            _apply_rules(self._measure(docs, struct("*").alias("row")), calibration)
            .filter("kept")
            .select("row.*")
        )

    def _measure(self, docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
        counts_udf = make_arrow_udf(
            _compute_text_counts, ", ".join(f"{name} bigint" for name in COUNTS)
        )
        # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its fields.
        counts = counts_udf.asNondeterministic()(text_or_empty().cast("binary"))
        with_counts = docs.select(
            *passthrough_cols,
            col(self.stratum).alias("stratum"),
            counts.alias("counts"),
        )
        base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        return (
            with_counts.select("*", "counts.*")
            .drop("counts")
            .withColumn("base_failed", expr(base_failed))
        )

    def _certify(self, metrics: DataFrame, labels: DataFrame) -> DataFrame:
        """For each stratum, select the candidate with the fewest holdout errors among those that pass testing."""
        examples = materialize(_get_labelled_examples(metrics, labels))
        is_held_out = pmod("text_hash", lit(3)) > 0
        candidates = materialize(_propose_cutoffs(examples.filter(~is_held_out)))
        alpha = self.error_level / max(
            candidates.select("stratum").distinct().count(), 1
        )

        is_rejected = reduce(operator.or_, map(_fails_rule, RULES))
        p_value_udf = make_arrow_udf(
            partial(binomial_cdf, chance=self.max_false_rejection), "double"
        )
        test_results = materialize(
            join_null_safe(
                examples.filter(is_held_out),
                broadcast_if_small(candidates),
                ["stratum"],
            )
            .groupBy("stratum", "caution", "cutoffs")
            .agg(
                count_if("is_good").alias("n_good"),
                count_if(col("is_good") & is_rejected).alias("n_rejected"),
                count_if(col("is_good") == is_rejected).alias("n_mistakes"),
            )
            .withColumn("p_value", p_value_udf("n_rejected", "n_good"))
        )
        running_window = Window.partitionBy("stratum").orderBy(desc("caution"))
        certified = test_results.withColumn(
            "worst", F.max("p_value").over(running_window)
        ).filter(col("worst") <= alpha)
        calibration = struct("cutoffs", "n_good", "n_rejected", "p_value")
        best = min_by(calibration, struct("n_mistakes", -col("caution"))).alias("best")
        return materialize(
            certified.groupBy("stratum").agg(best).select("stratum", "best.*")
        )


def binomial_cdf(successes: int, trials: int, chance: float) -> float:
    """Return the exact probability of at most `successes` in `trials`, computed in log space."""
    k = np.arange(successes)
    log_ratios = np.log((trials - k) / (k + 1) * chance / (1 - chance))
    log_pmf = trials * np.log1p(-chance) + np.concatenate(
        [[0.0], np.cumsum(log_ratios)]
    )
    return min(float(np.exp(np.logaddexp.reduce(log_pmf))), 1.0)


def _get_labelled_examples(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct, consistently labelled texts that pass the base rules."""
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    by_text = (
        metrics.filter("NOT base_failed")
        .join(valid_labels, "doc_id")
        .groupBy("stratum", "text_hash", *COUNTS)
    )
    consistent_examples = by_text.agg(avg("quality").alias("quality")).filter(
        col("quality").isin(0, 1)
    )
    return consistent_examples.withColumn("is_good", col("quality") == 1)


def _propose_cutoffs(examples: DataFrame) -> DataFrame:
    """Compute candidate `cutoffs` for each stratum and caution level.

    A rule gets no cutoff unless it can reject more bad texts than good ones. The most aggressive cutoff minimizes
    misclassifications and is the midpoint between two observed values.
    """
    binned_signals = array(
        *(F.round(expr(signal) * _LEVELS) / _LEVELS for signal in RULES.values())
    )
    histogram = (
        examples.select(
            "stratum", "is_good", posexplode(binned_signals).alias("rule", "value")
        )
        .groupBy("stratum", "rule", "value")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )
    descending_window = Window.partitionBy("stratum", "rule").orderBy(desc("value"))
    gain = F.sum(col("bad") - col("good")).over(descending_window).alias("gain")
    midpoint = ((col("value") + lead("value").over(descending_window)) / 2).alias(
        "cutoff"
    )
    rule_cutoffs = (
        histogram.withColumn("split", struct(gain, midpoint))
        .groupBy("stratum", "rule")
        .agg(
            F.max("split").alias("boldest"),
            expr("try_divide(sum(good * value), sum(good))").alias("mean"),
            expr("try_divide(sum(good * value * value), sum(good))").alias("square"),
        )
        .filter("boldest.gain > 0 AND mean IS NOT NULL")
        .withColumn("caution", explode(lit(_CAUTION_LEVELS)))
        .withColumn(
            "cutoff",
            expr(
                "greatest(boldest.cutoff, mean + caution * sqrt(abs(square - mean * mean)))"
            ),
        )
    )
    cutoffs = (
        expr(f"max(cutoff) FILTER (WHERE rule = {index})").alias(name)
        for index, name in enumerate(RULES)
    )
    return rule_cutoffs.groupBy("stratum", "caution").agg(
        struct(*cutoffs).alias("cutoffs")
    )


def _fails_rule(rule: str) -> Column:
    return coalesce(
        when(col("n_words") > 0, expr(RULES[rule])) > col(f"cutoffs.{rule}"), lit(False)
    )


def _apply_rules(metrics: DataFrame, calibration: DataFrame) -> DataFrame:
    failed_rules = array_compact(
        array(*(when(_fails_rule(rule), rule) for rule in RULES))
    )
    return (
        join_null_safe(
            metrics,
            broadcast_if_small(calibration.select("stratum", "cutoffs")),
            ["stratum"],
            "left",
        )
        .withColumn("failed_rules", failed_rules)
        .withColumn("kept", ~col("base_failed") & (array_size("failed_rules") == 0))
    )


def _compute_text_counts(text: bytes) -> dict[str, int]:
    def count_bytes_in(byte_set: bytes) -> int:
        return len(text) - len(text.translate(None, byte_set))

    n_words = len(text.split(None, REPEAT_WINDOW))
    n_repeat_words = 0
    if n_words > REPEAT_WINDOW:
        hashes = np.concatenate(list(shingle_hashes(text, REPEAT_WINDOW)))
        repeat_coverage = np.convolve(
            is_duplicated(hashes), np.ones(REPEAT_WINDOW, np.float32)
        )
        n_words = len(repeat_coverage)
        n_repeat_words = np.count_nonzero(repeat_coverage)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": n_words,
        "word_chars": len(text) - count_bytes_in(_NOT_WORD_CHARS),
        "n_symbols": count_bytes_in(_SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "n_lines": len(lines),
        "n_capitals": count_bytes_in(_CAPITALS),
        "n_non_letters": count_bytes_in(_NON_LETTERS),
    }
