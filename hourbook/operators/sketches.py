"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per task instead of raw values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, inline, percentile_approx

from hourbook.functions.times import seconds_between

_PERCENTILES = (50, 90, 99)


def estimate_logging_delays(pairs: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Estimate percentiles of the delay in seconds from an event's end to `logged_at`, per logging tool."""
    quantiles = percentile_approx(
        seconds_between("end_tm", "logged_at"),
        [percent / 100 for percent in _PERCENTILES],
        math.ceil(1 / rank_error),
    )
    delay_stats = (
        pairs.dropna(subset="end_tm")
        .groupBy("created_with")
        .agg(count("*").alias("pair_count"), quantiles.alias("quantiles"))
    )
    percentile_cols = (
        col("quantiles")[index].alias(f"p{percent}_seconds")
        for index, percent in enumerate(_PERCENTILES)
    )
    return delay_stats.select("created_with", "pair_count", *percentile_cols)


def find_frequent_titles(events: DataFrame, support: float = 0.002) -> DataFrame:
    """Return all titles whose frequency among titled events is at least `support`, and none below `support / 2`.

    A frequent-items sketch that tracks `k` titles has a count error of less than `4 / k` of all events.
    The sketch is sized for an error of `support / 8`, and the threshold is midway between the two bounds.
    """
    top_titles = expr(
        f"approx_top_k(summary, {math.ceil(2 / support)}, {math.ceil(32 / support)})"
    )
    sketch = events.dropna(subset="summary").agg(
        top_titles.alias("titles"), count("*").alias("total_events")
    )
    estimates = sketch.select(
        inline("titles").alias("summary", "event_estimate"), "total_events"
    )
    return estimates.filter(
        col("event_estimate") >= 0.75 * support * col("total_events")
    )
