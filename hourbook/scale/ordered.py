"""Skew-resistant ranks, running aggregates and as-of joins.

`Window.partitionBy(owner)` sends all of an owner's rows to one task. This module instead range-partitions
rows into evenly sized slices, so a large group spans many partitions. Window functions run within each
partition, and their results are merged with partial aggregates from the group's other partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from hourbook.functions import ColumnOrName, as_column
from hourbook.scale.checkpoints import materialize
from hourbook.scale.joins import join_null_safe

_SLICE_COLUMN = "_slice"

# Functions that merge two partial results of each supported aggregate. Null means "no rows".
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: coalesce(a + b, a, b),
    F.min: least,
    F.max: greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """`F.sum`, `F.min` or `F.max` of a value over the rows preceding or following the current row."""

    aggregate: Callable[[ColumnOrName], Column]
    value: Column
    looks_ahead: bool

    def over(
        self,
        value: ColumnOrName,
        partition_by: Sequence[str],
        order_by: Sequence[Column],
    ) -> Column:
        """Build the window aggregate of `value`. For following rows, the sort is reversed to keep evaluation linear."""
        sort_cols = [
            column.desc() if self.looks_ahead else column.asc() for column in order_by
        ]
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window)


def agg_preceding(
    agg_fn: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> RunningAggregate:
    """Define an aggregate over the preceding rows in a group. It is null for the first row."""
    return RunningAggregate(agg_fn, as_column(value), looks_ahead=False)


def agg_following(
    agg_fn: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> RunningAggregate:
    """Define an aggregate over the following rows in a group. It is null for the last row."""
    return RunningAggregate(agg_fn, as_column(value), looks_ahead=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows, grouped by `keys` and in ascending `order` within each group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Range-partition `df`. Tied rows share a partition, so `order_by` should end with a unique column."""
        order_by = [as_column(column) for column in order_by]
        # Range boundaries are sampled, so checkpoint to keep them consistent across downstream reads.
        partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        return cls(materialize(partitioned_df), keys, order_by)

    def with_running(self, **aggs: RunningAggregate) -> OrderedGroups:
        """Add running aggregates. Chained calls can build on them without repeating the range partitioning."""
        partition_by = [*self.keys, _SLICE_COLUMN]
        local_aggs = {
            name: spec.over(spec.value, partition_by, self.order)
            for name, spec in aggs.items()
        }
        merged_aggs = {
            name: _MERGE_FUNCTIONS[spec.aggregate](col(name), col(f"_carry_{name}"))
            for name, spec in aggs.items()
        }
        # At most two rows per partition are broadcast, since only its first and last groups can cross a boundary.
        carry_df = broadcast(self._carries(aggs))
        df = join_null_safe(
            self.sliced.withColumns(local_aggs), carry_df, partition_by, "left"
        ).withColumns(merged_aggs)
        return replace(self, sliced=df.drop(*(f"_carry_{name}" for name in aggs)))

    def _carries(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """For each partition of a multi-partition group, aggregate the group's preceding or following partitions."""
        partials_df = self.sliced.groupBy(*self.keys, _SLICE_COLUMN).agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in aggs.items())
        )
        carry_df = partials_df.select(
            *self.keys,
            _SLICE_COLUMN,
            count("*").over(Window.partitionBy(*self.keys)).alias("_pieces"),
            *(
                spec.over(name, self.keys, [col(_SLICE_COLUMN)]).alias(f"_carry_{name}")
                for name, spec in aggs.items()
            ),
        )
        return carry_df.filter(col("_pieces") > 1).drop("_pieces")

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added aggregates, without the internal partition ID column."""
        return self.sliced.drop(_SLICE_COLUMN)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number within each group, or across the whole DataFrame if `keys` is empty."""
    groups = OrderedGroups.of(df, keys, order_by).with_running(
        **{output_col: agg_preceding(F.sum, lit(1))}
    )
    return groups.rows.fillna(0, [output_col])


def aggregate_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    **aggs: RunningAggregate,
) -> DataFrame:
    """As-of join that adds to each left row aggregates over the right rows with the same key, without fan-out.

    `agg_preceding` covers right rows at or before the left row's `time_col`, and `agg_following` those strictly
    later. `right` should be aggregated to one row per key and time, and share no other columns with `left`.
    """
    # Right rows have a null tie-breaker and sort first. The hash lets left rows with equal times span partitions.
    tagged_df = left.withColumn("_probe", xxhash64(*left.columns))
    groups = OrderedGroups.of(
        tagged_df.unionByName(right, allowMissingColumns=True),
        keys,
        [time_col, "_probe"],
    )
    result_df = groups.with_running(**aggs).rows.filter(col("_probe").isNotNull())
    return result_df.select(*left.columns, *aggs)
