"""Null-safe joins and time range joins, implemented as equi-joins."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    unix_micros,
    when,
)

# Bucket widths in microseconds as powers of two: 17 minutes, 4.8 hours, 3.2 days, 51 days, unbounded.
_BUCKET_BITS = (30, 34, 38, 42, 63)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns.

    Also use this when joining to an aggregate grouped by the same keys. A plain join would reuse the
    aggregate's partitioning, which prevents AQE from splitting skewed partitions on the other side.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_points_to_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bound_cols: tuple[str, str],
) -> DataFrame:
    """Join each point to the intervals that have the same key and contain it, with inclusive bounds.

    Joining on `keys` alone would produce a Cartesian product per key. Instead, each interval uses the
    smallest bucket width that exceeds its length, so it overlaps at most two buckets, and each point is
    replicated once per width. Points are then compared only with nearby intervals, hot keys are spread
    across buckets, and long intervals need no more buckets than short ones.
    """
    start, end = (unix_micros(bound) for bound in bound_cols)
    bucket_bits = coalesce(
        *(when(_bucket(end - start, lit(bits)) == 0, bits) for bits in _BUCKET_BITS)
    )
    buckets = sequence(_bucket(start, col("_grid")), _bucket(end, col("_grid")))
    bucketed_intervals = (
        intervals.filter(start <= end)
        .withColumn("_grid", bucket_bits)
        .withColumn("_bucket", explode(buckets))
    )
    bucketed_points = points.withColumn(
        "_grid", explode(lit(list(_BUCKET_BITS)))
    ).withColumn("_bucket", _bucket(unix_micros(time_col), col("_grid")))
    joined_df = join_null_safe(
        bucketed_points, bucketed_intervals, [*keys, "_grid", "_bucket"]
    )
    return joined_df.filter(
        col(time_col).between(col(bound_cols[0]), col(bound_cols[1]))
    ).drop("_grid", "_bucket")


def _bucket(micros: Column, bits: Column) -> Column:
    return call_function("shiftright", micros, bits)
