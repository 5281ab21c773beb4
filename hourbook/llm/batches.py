"""Helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Item = TypeVar("Item")

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024


def limit_arrow_batch_size() -> None:
    """Cap the Arrow batch size of the active session, unless it is already configured.

    A Python worker holds several copies of a batch and retains that memory while idle between stages.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Iterate over a batch's rows as Python tuples, converting lazily to avoid holding all text in memory twice."""
    return (tuple(value.as_py() for value in row) for row in zip(*columns))


def make_arrow_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` with the values of each row in a batch."""
    limit_arrow_batch_size()
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        return pa.array([func(*row) for row in iter_rows(columns)], arrow_type)

    return arrow_udf(evaluate, spark_type)


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items, flushing each as soon as its total size reaches `target_size`."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size(item)
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the values that occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
