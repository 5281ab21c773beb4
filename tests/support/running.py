"""Concurrent query execution. Planning dominates runtime on small tables, so queries parallelize well."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession

from hourbook.plans.catalog import catalog


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future[pa.Table]]:
    """Run the named queries and return their completed futures. A failed query raises when `result()` is called."""
    queries = catalog()
    with ThreadPoolExecutor(max_workers=3) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in names
        }
