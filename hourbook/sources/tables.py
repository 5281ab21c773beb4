"""Source and output Parquet tables on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, max_by, struct
from pyspark.sql.types import StringType, StructType

from hourbook.functions.times import parse_timestamp, utc_date
from hourbook.scale.bounds import get_column_bounds
from hourbook.scale.checkpoints import materialize
from hourbook.scale.joins import join_null_safe
from hourbook.scale.keyed import split_by_keys

# Cap the files per micro-batch so that little work is lost if a job stops while processing a large backlog.
DEFAULT_FILES_PER_BATCH = 10_000

_SNAPSHOT = "snapshot"
_MERGED = "merged"
_BATCH = "batch"
_PART_NAME_PATTERN = re.compile(r"/((\d+)-([a-z]+)(\d*)-\w+)(?:,|}$)")
_DAY_COLUMN = "utc_day"


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast `df` to `schema`, filling missing columns with nulls and dropping extra columns."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    sources = {name: name if name in df.columns else "NULL" for name in fields.names}
    return df.selectExpr(
        *(
            f"CAST({sources[f.name]} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in fields
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    return conform_to_schema(spark.range(1).select().filter(lit(False)), schema)


def get_file_system(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


class ReadableTable(Protocol):
    """Any table that can be read as a DataFrame."""

    def read(self) -> DataFrame:
        """Return the table's rows."""


@dataclass(frozen=True)
class SourceTable:
    """An externally managed Parquet file or directory."""

    spark: SparkSession
    path: str
    schema: str

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        file_system, path = get_file_system(self.spark, self.path)
        return file_system.exists(path)

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read existing and newly arriving files as a stream."""
        max_files = files_per_batch or DEFAULT_FILES_PER_BATCH
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", max_files
        )
        file_system, path = get_file_system(self.spark, self.path)
        if file_system.getFileStatus(path).isDirectory():
            return reader.parquet(self.path)
        # The file stream source requires a directory or a glob, so address a single file with a glob.
        return reader.parquet(f"{path.getParent().toString()}/{{{path.getName()}}}")


class _Part(NamedTuple):
    """A table subdirectory. `mark` is the batch ID or, for a merged part, the first part number it covers."""

    number: int
    kind: str
    mark: int
    path: str

    @property
    def first_number(self) -> int:
        """The lowest part number covered by this part."""
        return {_SNAPSHOT: 0, _MERGED: self.mark}.get(self.kind, self.number)


class Table:
    """A Parquet table with atomic writes, so a job can safely be interrupted at any point.

    Each write creates a new subdirectory (a part), which is visible to readers only once it has a
    `_SUCCESS` marker. Nothing is overwritten, renamed or deleted. Concurrent writers are not supported.
    Tiered compaction merges `merge_every` parts at a time, so readers open O(log n) parts after n writes.

    `base` supplies the initial rows, which are not copied. `sorted_by` names a non-null column that
    roughly increases over time. Files are sorted by it, so looking up a few recent rows skips most
    files. If it holds timestamps, `daily` also partitions the table by its UTC date.
    """

    file_format = "parquet"
    write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    merge_every = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        base: ReadableTable | None = None,
        sorted_by: str | None = None,
        daily: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.base = base
        self.sorted_by = sorted_by
        self.daily = daily

    def read(self) -> DataFrame:
        """Read the committed rows. Later writes do not affect the returned DataFrame."""
        return self._read_days(lit(True))

    def read_between(self, start: Column, end: Column) -> DataFrame:
        """Read a superset of the rows between two constant timestamps, pruning other date partitions."""
        return self._read_days(col(_DAY_COLUMN).between(utc_date(start), utc_date(end)))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the dates present in the materialized `df`, or its `sorted_by` range if the table is not `daily`."""
        if self.daily:
            return self._read_days(
                col(_DAY_COLUMN).isin(
                    df.agg(collect_set(self._day().cast("string"))).first()[0]
                )
            )
        if self.sorted_by is None:
            return self.read()
        bounds = get_column_bounds(df, self.sorted_by)
        return self.read().filter(
            col(self.sorted_by).between(*bounds) if bounds else lit(False)
        )

    def read_batches_after(self, batch_id: int) -> DataFrame:
        """Read the rows appended by batches after `batch_id`."""
        later_parts = (
            part
            for part in self._parts()
            if part.kind == _BATCH and part.mark > batch_id
        )
        return self._load(
            [part for part in later_parts if self._is_committed(part)], lit(True)
        )

    def last_batch_id(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return next(
            (
                part.mark
                for part in self._parts()
                if part.kind == _BATCH and self._is_committed(part)
            ),
            -1,
        )

    def is_written(self) -> bool:
        """Return whether any write has been committed."""
        return any(map(self._is_committed, self._parts()))

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of the materialized `df` whose `keys` are not yet in the table."""
        if self.base is None and not self.is_written():
            return df
        return materialize(
            join_null_safe(
                df, self.read_around(df).select(*keys).distinct(), keys, "left_anti"
            )
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` atomically. Batch IDs must increase; an already committed `batch_id` is skipped."""
        if batch_id is None or batch_id > self.last_batch_id():
            self._write(df, "rows" if batch_id is None else f"{_BATCH}{batch_id}")
            self._merge_small_parts()

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append any rows whose `keys` are not yet in the table."""
        new_df = self.missing(conform_to_schema(df, self.schema), keys)
        if not new_df.isEmpty():
            self.append(new_df)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`, which may be derived from the table itself."""
        self._write(df, _SNAPSHOT)

    def compact(self) -> None:
        """Rewrite the table as one part, so that readers open fewer files."""
        self.replace(self.read())

    def _day(self) -> Column:
        is_string = isinstance(self.schema[self.sorted_by].dataType, StringType)
        return utc_date(
            parse_timestamp(self.sorted_by) if is_string else self.sorted_by
        )

    def _read_days(self, partition_filter: Column) -> DataFrame:
        parts = self._live_parts()
        df = self._load(parts, partition_filter)
        if self.base is None or any(part.kind == _SNAPSHOT for part in parts):
            return df
        return conform_to_schema(self.base.read(), self.schema).unionByName(df)

    def _load(self, parts: Sequence[_Part], partition_filter: Column) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema)
        paths = [part.path for part in parts]
        if not self.daily:
            return self.spark.read.load(paths, self.file_format, self.schema)
        schema = StructType(list(self.schema)).add(_DAY_COLUMN, "date")
        # Each part has its own date partitions, which Spark would otherwise reject as conflicting directory structures.
        df = self.spark.read.load(
            paths, self.file_format, schema, ignoreInvalidPartitionPaths=True
        )
        return df.filter(partition_filter).drop(_DAY_COLUMN)

    def _write(self, df: DataFrame, tag: str) -> None:
        part_number = max((part.number for part in self._parts()), default=0) + 1
        df = conform_to_schema(df, self.schema)
        partition_columns = [_DAY_COLUMN] if self.daily else []
        if self.daily:
            df = df.withColumn(_DAY_COLUMN, self._day()).hint("rebalance", _DAY_COLUMN)
        if self.sorted_by:
            df = df.sortWithinPartitions(*partition_columns, self.sorted_by)
        path = f"{self.path}/{part_number:08d}-{tag}-{uuid.uuid4().hex}"
        df.write.save(
            path, self.file_format, partitionBy=partition_columns, **self.write_options
        )

    def _merge_small_parts(self) -> None:
        """Compact the newest `merge_every` parts unless the oldest is a snapshot or in a higher tier than the newest."""
        while (
            len(newest_parts := self._live_parts()[: self.merge_every])
            == self.merge_every
        ):
            if newest_parts[-1].kind == _SNAPSHOT or self._tier(
                newest_parts[-1]
            ) > self._tier(newest_parts[0]):
                return
            self._write(
                self._load(newest_parts, lit(True)),
                f"{_MERGED}{newest_parts[-1].first_number}",
            )

    def _tier(self, part: _Part) -> int:
        write_count = part.number - part.first_number + 1
        return sum(
            write_count >= self.merge_every**tier
            for tier in range(write_count.bit_length())
        )

    def _live_parts(self) -> list[_Part]:
        """Return the committed parts that have not been superseded, newest first."""
        live_parts = []
        for part in self._parts():
            if (
                not live_parts or part.number < live_parts[-1].first_number
            ) and self._is_committed(part):
                live_parts.append(part)
        return live_parts

    def _is_committed(self, part: _Part) -> bool:
        file_system, marker = get_file_system(self.spark, f"{part.path}/_SUCCESS")
        return file_system.exists(marker)

    def _parts(self) -> list[_Part]:
        """List all parts, committed or not, newest first. Their names are fetched from the JVM as a single string."""
        file_system, table_dir = get_file_system(self.spark, self.path)
        if not file_system.exists(table_dir):
            return []
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(table_dir))
        matches = _PART_NAME_PATTERN.findall(
            apache.commons.lang3.ArrayUtils.toString(paths)
        )
        parts = (
            _Part(int(number), kind, int(mark or 0), f"{self.path}/{name}")
            for name, number, kind, mark in matches
        )
        return sorted(parts, reverse=True)


class JsonTable(Table):
    """A `Table` stored as JSON Lines, with null fields written explicitly."""

    file_format = "json"
    write_options = {**Table.write_options, "ignoreNullFields": "false"}


class KeyedTable(Table):
    """A merge-on-read table with one current row per key, for streams that update their results.

    An upsert writes only the changed rows, and `read` returns the latest row per key. Columns in `combine`
    are instead aggregated across all of a key's upserts with `F.sum`, `F.min` or `F.max`. The table is
    compacted every `compact_every` batches, which bounds the number of stale rows that readers must skip.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, Callable[[str], Column]] | None = None,
        compact_every: int = 100,
    ):
        super().__init__(spark, path, f"{schema}, _batch_id bigint")
        self.keys = list(keys)
        self.combine = combine or {}
        self.compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch by key. Replaying the batch is idempotent."""
        self.append(df.withColumn("_batch_id", lit(batch_id)), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        columns = [name for name in self.schema.names if name != "_batch_id"]
        values = struct(
            "_batch_id",
            *(name for name in columns if name not in [*self.keys, *self.combine]),
        )
        # Compacted rows have a null batch ID and are older than any row that has one.
        latest = max_by(values, coalesce("_batch_id", lit(-1))).alias("latest")
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.combine.items()
        )
        return (
            super()
            .read()
            .groupBy(*self.keys)
            .agg(latest, *agg_exprs)
            .select("*", "latest.*")
            .select(*columns)
        )


@dataclass(frozen=True)
class MergedSource(SourceTable):
    """A source table keyed by `keys` that may have a more recent, merged version at `merged_path`."""

    merged_path: str
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Read the merged rows plus any source rows added since the merge."""
        source_df = super().read()
        merged_table = Table(self.spark, self.merged_path, self.schema)
        if not merged_table.is_written():
            return source_df
        merged_df = merged_table.read()
        keys = list(self.keys)
        # Anti-join on the key columns alone to avoid shuffling the source's other columns.
        new_keys = materialize(
            source_df.select(*keys).join(merged_df.select(*keys), keys, "left_anti")
        )
        if new_keys.isEmpty():
            return merged_df
        candidates, _ = split_by_keys(source_df, new_keys)
        return merged_df.unionByName(
            join_null_safe(candidates, new_keys, keys, "left_semi")
        )
