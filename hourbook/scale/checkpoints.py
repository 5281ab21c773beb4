"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by `materialize` to its checkpoint directory.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediates: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="hourbook-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a reliable checkpoint, so that all downstream reads see the same rows.

    Upstream shuffle files are removed immediately. Spark would otherwise keep them until a later garbage collection.
    """
    get_shared_dir(df.sparkSession)
    checkpoint = df.checkpoint()
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    materialized_df = _reset_size_estimate(checkpoint)
    checkpoint_dir = checkpoint._jdf.logicalPlan().rdd().getCheckpointFile()
    if checkpoint_dir.isDefined():
        _folders[materialized_df] = checkpoint_dir.get()
    _intermediates.get([]).append(materialized_df)
    return materialized_df


def materialize_with_cleanup(
    build_fn: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize `build_fn(*args)` and release any intermediate checkpoints that `build_fn` created."""
    intermediate_dfs: list[DataFrame] = []
    token = _intermediates.set(intermediate_dfs)
    try:
        df = build_fn(*args)
    finally:
        _intermediates.reset(token)
    materialized_df = materialize(df)
    release_checkpoints(*intermediate_dfs)
    return materialized_df


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the checkpoint files of `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if checkpoint_dir := _folders.pop(df, None):
            spark = df.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _reset_size_estimate(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    query_execution = df._jdf.queryExecution()
    if query_execution.logical().stats().sizeInBytes() < 2**63:
        return df
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop, the number of
    # digits would grow exponentially until planning stalls, so drop any estimate that exceeds a signed 64-bit integer.
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), df._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)
