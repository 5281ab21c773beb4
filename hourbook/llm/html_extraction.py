"""Extract the main text of web pages as their maximum-scoring token subsequence (Pasternack and Roth, 2009).

For each feature (see `html_tokens`), labelled pages give the probability that a token with it belongs to the article.
Words score that probability (positive) and tags score its logarithm (negative). A linear scan finds the contiguous span
with the maximum sum. The main text is the paragraphs of that span, excluding embedded boilerplate such as adverts.

Labels may come from annotators or from pages whose markup declares their article. Such pages are counted a second time
with the declaration ignored, so that the model generalizes to pages without one.

Edge cases: null, empty or all-boilerplate pages yield an empty string. Malformed or truncated markup is parsed on a
best-effort basis. Ties between spans go to the first. Every row gets its own result, but duplicate pages count once in
training. Without labelled pages the priors apply, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit, xxhash64

from hourbook.llm.batches import make_arrow_udf
from hourbook.llm.html_tokens import (
    BOX_TAG,
    BOXED_WORDS,
    INLINE_TAG,
    INSIDE,
    LAYOUT_TAG,
    LINK_WORDS,
    OUTSIDE,
    TEXT_TAG,
    WORDS,
    Page,
    Token,
    extract_paragraphs,
)
from hourbook.scale.checkpoints import materialize

# Learned probabilities, keyed by feature and by feature plus style.
Weights = Mapping[tuple[str, ...], float]

MAX_PAGES = 2_000
MAX_FEATURES = 20_000

_PRIORS = {
    WORDS: 0.9,
    LINK_WORDS: 0.1,
    BOXED_WORDS: 0.0001,
    INLINE_TAG: 0.9,
    TEXT_TAG: 0.8,
    LAYOUT_TAG: 0.1,
    BOX_TAG: 0.1,
}
_WORD_TYPES = (WORDS, LINK_WORDS, BOXED_WORDS)
# The prior's pseudocount, and a probability floor that caps a tag's penalty at about four words.
_PRIOR_TOKENS = 10
_MIN_TAG_PROBABILITY = 0.02

_FEATURE_KEY = ["zone", "type", "name"]
_COUNTS_SCHEMA = "array<struct<zone: string, type: string, name: string, style: string, seen: bigint, wanted: bigint>>"


def label_pages_from_markup(
    pages_df: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Sample up to `max_pages` pages and return `html` and `main_text` for those whose markup declares an article."""
    declared_text = make_arrow_udf(_extract_declared_text, "string")("html")
    return materialize(
        _sample_by_hash(pages_df.select("html"), max_pages).withColumn(
            "main_text", declared_text
        )
    ).dropna()


def learn_weights(
    labelled_df: DataFrame, max_pages: int = MAX_PAGES, max_features: int = MAX_FEATURES
) -> Weights:
    """Fit the `max_features` most frequent features on up to `max_pages` rows of `html` and ground-truth `main_text`."""
    sample_df = _sample_by_hash(
        labelled_df.select("html", "main_text").dropna(), max_pages
    )
    counts_df = sample_df.select(
        inline(make_arrow_udf(_count_features, _COUNTS_SCHEMA)("html", "main_text"))
    )
    totals_df = counts_df.groupingSets(
        [_FEATURE_KEY, [*_FEATURE_KEY, "style"]], *_FEATURE_KEY, "style"
    ).agg(F.sum("seen").alias("seen"), F.sum("wanted").alias("wanted"))
    weights = {}
    # Each feature sorts before its per-style rows, which use its probability as their prior.
    for zone, token_type, name, style, total, positives in totals_df.orderBy(
        desc("seen"), "style", *_FEATURE_KEY
    ).take(max_features):
        feature = (zone, token_type, name)
        probability = (
            positives + _PRIOR_TOKENS * weights.get(feature, _prior(zone, token_type))
        ) / (total + _PRIOR_TOKENS)
        weights[feature if style is None else (*feature, style)] = probability
    return weights


def extract_text(pages_df: DataFrame, weights: Weights) -> DataFrame:
    """Set `text` on every row to the main text of `html`, with paragraphs separated by blank lines."""
    return pages_df.withColumn(
        "text", make_arrow_udf(partial(main_text, weights=weights), "string")("html")
    )


def main_text(html: str | None, weights: Weights) -> str:
    """Extract the main text of a single page."""
    tokens = Page(html).tokens()
    best_span = tokens[
        find_max_subarray([_score_token(token, weights) for token in tokens])
    ]
    article_blocks = {token.block for token in best_span}
    return "\n\n".join(
        extract_paragraphs(
            [token for token in tokens if token.block in article_blocks]
        ).values()
    )


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first, shortest slice with the maximum sum (Kadane's algorithm); empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for stop, score in enumerate(scores, 1):
        current_sum += score
        if current_sum > best_sum:
            best_slice = slice(start, stop)
            best_sum = current_sum
        elif current_sum <= 0:
            start, current_sum = stop, 0.0
    return best_slice


def _sample_by_hash(pages_df: DataFrame, limit: int) -> DataFrame:
    """Sample the `limit` distinct rows with the smallest hashes. Only hashes are sorted, so no task collects all pages."""
    hashed_df = pages_df.withColumn("draw", xxhash64(*pages_df.columns))
    threshold = (
        hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()[0]
    )
    return (
        hashed_df.filter(col("draw") <= lit(threshold))
        .dropDuplicates(["draw"])
        .drop("draw")
    )


def _prior(zone: str, token_type: str) -> float:
    if zone == INSIDE and token_type != BOXED_WORDS:
        return 0.95
    return _PRIORS[token_type] / (100 if zone == OUTSIDE else 1)


def _score_token(token: Token, weights: Weights) -> float:
    zone, token_type, _ = token.feature
    probability = (
        weights.get((*token.feature, token.style))
        or weights.get(token.feature)
        or _prior(zone, token_type)
    )
    return (
        probability * token.n_words
        if token_type in _WORD_TYPES
        else log(max(probability, _MIN_TAG_PROBABILITY))
    )


def _extract_declared_text(html: str | None) -> str | None:
    article_tokens = [
        token for token in Page(html).tokens() if token.feature[0] == INSIDE
    ]
    return "\n\n".join(extract_paragraphs(article_tokens).values()) or None


def _count_features(html: str, wanted_text: str) -> list[tuple]:
    """Count the occurrences of each feature and style in a page, in total and within the labelled article."""
    page = Page(html)
    paragraphs = set(wanted_text.split("\n\n"))
    total_counts = Counter()
    positive_counts = Counter()
    for use_declaration in (True, False) if page.article else (False,):
        tokens = page.tokens(use_declaration)
        article_blocks = {
            block
            for block, text in extract_paragraphs(tokens).items()
            if text in paragraphs
        }
        word_indices = {
            index
            for index, token in enumerate(tokens)
            if token.n_words and token.text and token.block in article_blocks
        }
        article_span = range(min(word_indices, default=0), max(word_indices, default=0))
        for index, token in enumerate(tokens):
            if token.n_words or token.feature[1] not in _WORD_TYPES:
                total_counts[*token.feature, token.style] += 1
                positive_counts[*token.feature, token.style] += index in (
                    word_indices if token.n_words else article_span
                )
    return [
        (*feature, count, positive_counts[feature])
        for feature, count in total_counts.items()
    ]
