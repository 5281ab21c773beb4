"""A keyed table partitioned by day, so that an upsert rewrites only the affected partitions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, concat, lit

from hourbook.functions.times import parse_timestamp, utc_date
from hourbook.scale.bounds import broadcast_if_small
from hourbook.scale.checkpoints import materialize
from hourbook.scale.keyed import deduplicate, split_by_keys
from hourbook.sources.tables import Table, conform_to_schema, create_empty_df

# Partition value for rows with a missing or unparseable timestamp.
NULL_DAY_PARTITION = "none"

_INDEX_SCHEMA = "day string, path string, earliest timestamp, latest timestamp"


@dataclass(frozen=True)
class DayPartitions:
    """A subset of a table's daily partition directories."""

    spark: SparkSession
    schema: str
    paths: Sequence[str]

    def read(self) -> DataFrame:
        """Read these partitions without listing or opening any other directory."""
        if not self.paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*self.paths)


class DayPartitionedTable:
    """A table with one row per key, partitioned by the UTC date of the timestamp string in `partition_time_col`.

    Changed partitions are written to a new directory. The `index` table maps each day to its current directory and is
    written last, so an interrupted write leaves the previous version intact. It also stores each partition's minimum
    `start_col`, so range queries can find long intervals that end days after the range. Only partition metadata is
    collected to the driver, never data rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        start_col: str,
        partition_time_col: str,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.start = parse_timestamp(start_col)
        self.instant = parse_timestamp(partition_time_col)
        self.index = Table(spark, f"{path}/index", _INDEX_SCHEMA)

    def read(self) -> DataFrame:
        """Read all partitions."""
        return self._days(lit(True)).read()

    def overlapping(self, start: datetime, end: datetime) -> DayPartitions:
        """Return the partitions that may contain rows overlapping the inclusive range from `start` to `end`."""
        return self._days((col("latest") >= start) & (col("earliest") <= end))

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows of `df` whose keys are not in the table yet, deduplicated by key."""
        df = conform_to_schema(df, self.schema)
        if not self.index.is_written():
            self._replace_days([], deduplicate(df, self.keys))
            return
        new_keys = materialize(
            df.select(*self.keys).subtract(self.read().select(*self.keys))
        )
        candidates_df, _ = split_by_keys(df, new_keys)
        inserts_df = candidates_df.join(
            broadcast_if_small(new_keys), self.keys, "left_semi"
        ).dropDuplicates(self.keys)
        self._apply(materialize(inserts_df), set())

    def update(
        self, keys_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Pass the existing rows matching `keys_df` to `merge_fn`, and upsert the new and changed rows that it returns.

        Locating the rows scans only the key and time columns. Only the upserted rows' old and new partitions are rewritten.
        """
        distinct_keys = materialize(keys_df.select(*self.keys).distinct())
        lookup_df = broadcast_if_small(distinct_keys)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            candidates_df, _ = split_by_keys(df, distinct_keys)
            return candidates_df.join(lookup_df, self.keys, "left_semi")

        key_partitions = materialize(
            filter_by_keys(self.read()).select(*self.keys, self._day())
        )
        existing_df = filter_by_keys(
            self._named(_collect_distinct_days(key_partitions))
        )
        upserts_df = materialize(conform_to_schema(merge_fn(existing_df), self.schema))
        self._apply(
            upserts_df,
            _collect_distinct_days(
                key_partitions.join(upserts_df, self.keys, "left_semi")
            ),
        )

    def compact(self, *days: str) -> None:
        """Compact partitions, given as `yyyy-MM-dd` or `NULL_DAY_PARTITION`, into files of the session's advisory size.

        Every update also compacts the partitions that it changes, so small files do not accumulate.
        """
        self._replace_days(days, self._named(days))

    def _apply(self, upserts_df: DataFrame, original_days: set[str]) -> None:
        affected_days = original_days | _collect_distinct_days(
            upserts_df.select(self._day())
        )
        if affected_days:
            keys_df = upserts_df.select(*self.keys)
            candidates_df, unmatched_df = split_by_keys(
                self._named(affected_days), keys_df
            )
            unchanged_df = unmatched_df.unionByName(
                candidates_df.join(broadcast_if_small(keys_df), self.keys, "left_anti")
            )
            self._replace_days(affected_days, unchanged_df.unionByName(upserts_df))

    def _replace_days(self, days: Collection[str], df: DataFrame) -> None:
        output_dir = f"{self.path}/rows-{uuid.uuid4().hex}"
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        df.select("*", self._day()).hint("rebalance", "day").write.parquet(
            output_dir, partitionBy="day"
        )
        written_df = self.spark.read.schema(self.schema).parquet(
            output_dir, recursiveFileLookup=True
        )
        bounds_df = written_df.groupBy(self._day()).agg(
            F.min(self.start), F.max(self.instant)
        )
        added_df = bounds_df.toDF("day", "earliest", "latest").withColumn(
            "path", concat(lit(f"{output_dir}/day="), "day")
        )
        unchanged_df = self.index.read().filter(~col("day").isin(list(days)))
        self.index.replace(unchanged_df.unionByName(added_df).hint("rebalance"))

    def _day(self) -> Column:
        return coalesce(
            utc_date(self.instant).cast("string"), lit(NULL_DAY_PARTITION)
        ).alias("day")

    def _named(self, days: Collection[str]) -> DataFrame:
        return self._days(col("day").isin(list(days))).read()

    def _days(self, condition: Column) -> DayPartitions:
        paths = self.index.read().filter(condition).select("path").collect()
        return DayPartitions(self.spark, self.schema, [path for (path,) in paths])


def _collect_distinct_days(df: DataFrame) -> set[str]:
    return set(df.agg(collect_set("day")).first()[0])
