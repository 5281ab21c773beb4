"""Evaluate stored models using manual corrections to the entries written by the sync job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from hourbook.learning.store import ModelVersion, model_id_as_of
from hourbook.operators.entries import SYNC_TOOL
from hourbook.operators.merging import RECORD_ORDER


def correction_rates(
    entries: DataFrame, records: DataFrame, history: Sequence[ModelVersion]
) -> DataFrame:
    """Compute the correction rate and most common replacement project for synced entries, per model and project.

    An entry is attributed to the model active when it was saved, or to null if none existed yet. It is *rechecked*
    if `records` has a version from that time or later, and *corrected* if its latest version has a different or null
    project. Reverted changes do not count as corrections. The rate is null if no entries were rechecked.
    """
    synced_entries = entries.filter(
        (col("created_with") == SYNC_TOOL) & col("pid").isNotNull()
    )
    latest_records = records.groupBy("entry_id").agg(
        F.max("logged_at").alias("saved_at"),
        max_by("pid", struct("logged_at", *RECORD_ORDER)).alias("last_pid"),
    )
    is_corrected = (col("saved_at") > col("logged_at")) & ~col("last_pid").eqNullSafe(
        col("pid")
    )
    new_pid = when(is_corrected, col("last_pid"))
    correction_counts = (
        synced_entries.select("entry_id", "pid", "logged_at")
        .dropDuplicates(["entry_id"])
        .join(latest_records, "entry_id", "left")
        .withColumns(
            {"model_id": model_id_as_of(history, "logged_at"), "new_pid": new_pid}
        )
        .groupBy("model_id", "pid", "new_pid")
        .agg(
            count("*").alias("entries"),
            count_if(col("saved_at") >= col("logged_at")).alias("rechecked"),
            count_if(is_corrected).alias("corrected"),
        )
    )
    frequency_sort_key = when(
        col("new_pid").isNotNull(), struct(-col("corrected"), "new_pid")
    )
    return correction_counts.groupBy("model_id", "pid").agg(
        F.sum("entries").alias("entry_count"),
        F.sum("rechecked").alias("rechecked_count"),
        F.sum("corrected").alias("corrected_count"),
        try_divide(F.sum("corrected"), F.sum("rechecked")).alias("correction_rate"),
        min_by("new_pid", frequency_sort_key).alias("top_new_pid"),
    )
