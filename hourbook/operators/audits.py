"""Time tracker audits: duplicate, near-duplicate, overlapping and stale entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from hourbook.functions.text import normalize_title
from hourbook.functions.times import (
    MICROS_PER_SECOND,
    floor_to_second,
    add_micros,
    seconds_between,
)
from hourbook.operators.entries import SYNC_TOOL, get_timed_entries
from hourbook.operators.events import EVENT_KEY, is_eligible, is_timed, parse_start_time
from hourbook.operators.matching import logging_entries
from hourbook.scale.checkpoints import materialize
from hourbook.scale.joins import join_null_safe
from hourbook.scale.ordered import (
    OrderedGroups,
    agg_following,
    agg_preceding,
    aggregate_as_of,
)

NEAR_MISS_SECONDS = 900

_ENTRY_MATCH_KEY = ["owner_id", "start_tm", "description"]


def duplicate_entries(entries: DataFrame) -> DataFrame:
    """Return entries that duplicate an earlier one's owner, start and description, with the entry ID to keep."""
    timed_entries = get_timed_entries(entries)
    groups = timed_entries.groupBy(*_ENTRY_MATCH_KEY).agg(
        count("*").alias("group_size"),
        F.min(struct("logged_at", "entry_id", "pid")).alias("kept"),
    )
    duplicates = join_null_safe(
        timed_entries, groups.filter(col("group_size") > 1), _ENTRY_MATCH_KEY
    )
    return duplicates.filter(col("entry_id") != col("kept.entry_id")).select(
        "entry_id",
        *_ENTRY_MATCH_KEY,
        "duration",
        col("kept.entry_id").alias("kept_entry_id"),
        "group_size",
        col("pid").eqNullSafe(col("kept.pid")).alias("same_project"),
    )


def find_near_miss_entries(
    pending: DataFrame, entries: DataFrame, tolerance_seconds: int = NEAR_MISS_SECONDS
) -> DataFrame:
    """Match pending events to the nearest entry with the same normalized title and a start within the tolerance.

    Uses an as-of aggregation per owner and normalized title to avoid joining each event to all of its
    candidates. The candidate count is the difference between the running totals at the tolerance bounds,
    and the nearest match is either the preceding or the following entry. Unmatched events are dropped.
    """
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    partition_cols = ["owner_id", "folded"]
    normalized_title = normalize_title("summary").alias("folded")
    titled_events = materialize(
        pending.dropna(subset="summary").select(
            *EVENT_KEY, "start_tm", "summary", normalized_title
        )
    )
    candidate_entries = logging_entries(entries).select(
        "owner_id", normalized_title, col("start_tm").alias("at"), "entry_id", "summary"
    )
    entries_by_start = (
        join_null_safe(
            candidate_entries,
            titled_events.select(*partition_cols).distinct(),
            partition_cols,
            "left_semi",
        )
        .dropDuplicates(["entry_id"])
        .groupBy(*partition_cols, "at")
        .agg(
            count("*").alias("entries"),
            F.min(struct("at", "entry_id", "summary")).alias("entry"),
        )
    )
    probes = titled_events.withColumn(
        "shift", explode(lit([-tolerance_micros - 1, 0, tolerance_micros]))
    ).withColumn("at", add_micros("start_tm", col("shift")))
    probe_results = aggregate_as_of(
        probes,
        entries_by_start,
        partition_cols,
        "at",
        so_far=agg_preceding(F.sum, "entries"),
        previous=agg_preceding(F.max, "entry"),
        following=agg_following(F.min, "entry"),
    ).fillna(0, ["so_far"])

    neighbours = (
        when(
            (col("shift") == 0) & entry.isNotNull(),
            struct(
                F.abs(unix_micros(entry["at"]) - unix_micros("start_tm")).alias(
                    "distance"
                ),
                entry["entry_id"].alias("entry_id"),
                seconds_between("start_tm", entry["at"]).alias("offset_seconds"),
                (entry["summary"] == col("summary")).alias("same_title"),
            ),
        )
        for entry in (col("previous"), col("following"))
    )
    per_event = probe_results.groupBy(*EVENT_KEY).agg(
        F.min(least(*neighbours)).alias("nearest"),
        (F.max("so_far") - F.min("so_far")).alias("candidate_count"),
    )
    return per_event.filter(col("candidate_count") > 0).select(
        *EVENT_KEY,
        "nearest.entry_id",
        "nearest.offset_seconds",
        "nearest.same_title",
        "candidate_count",
    )


def find_stale_auto_entries(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Return sync-created entries whose event has since been declined, renamed, moved or deleted."""
    event_keys = (
        events.filter(is_timed())
        .groupBy(
            "owner_id",
            parse_start_time().alias("start_tm"),
            col("summary").alias("description"),
        )
        .agg(bool_or(is_eligible()).alias("any_eligible"))
    )
    event_starts = (
        event_keys.select("owner_id", "start_tm")
        .distinct()
        .withColumn("start_is_taken", lit(True))
    )
    synced_entries = get_timed_entries(entries.filter(col("created_with") == SYNC_TOOL))
    stale = join_null_safe(synced_entries, event_keys, _ENTRY_MATCH_KEY, "left").filter(
        ~col("any_eligible").eqNullSafe(True)
    )
    reason = (
        when(col("any_eligible").isNotNull(), "not_eligible")
        .when(col("start_is_taken"), "other_title")
        .otherwise("no_event")
    )
    stale_with_starts = join_null_safe(
        stale, event_starts, ["owner_id", "start_tm"], "left"
    )
    return stale_with_starts.select(
        "entry_id", *_ENTRY_MATCH_KEY, "duration", "pid", reason.alias("reason")
    )


def compute_double_counted_time(entries: DataFrame) -> DataFrame:
    """Merge each owner's overlapping entries into blocks and compute the double-counted seconds per block."""
    intervals = (
        get_timed_entries(entries)
        .withColumns(
            {"start": floor_to_second("start_tm"), "stop": floor_to_second("stop_tm")}
        )
        .select("owner_id", "entry_id", "start", "stop")
        .filter(col("stop") > col("start"))
    )
    is_block_start = col("covered_until").isNull() | (
        col("start") >= col("covered_until")
    )
    with_block_start = (
        OrderedGroups.of(intervals, ["owner_id"], ["start", "entry_id"])
        .with_running(covered_until=agg_preceding(F.max, "stop"))
        .with_running(
            earlier_block=agg_preceding(F.max, when(is_block_start, col("start")))
        )
        .rows.withColumn(
            "block_start",
            when(is_block_start, col("start")).otherwise(col("earlier_block")),
        )
    )
    blocks = with_block_start.groupBy("owner_id", "block_start").agg(
        F.max("stop").alias("block_end"),
        count("*").alias("entry_count"),
        F.sum(seconds_between("start", "stop")).alias("logged_seconds"),
    )
    excess_seconds = col("logged_seconds") - seconds_between("block_start", "block_end")
    return blocks.filter(col("entry_count") > 1).withColumn(
        "excess_seconds", excess_seconds
    )
