"""Expand recurring series and report the status of their occurrences."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    extract,
    floor,
    least,
    lit,
    make_dt_interval,
    min_by,
    sequence,
    struct,
    when,
)

from hourbook.functions.times import (
    MICROS_PER_SECOND,
    parse_timestamp,
    add_micros,
    seconds_between,
    localize_timestamp,
)
from hourbook.operators.events import is_eligible, parse_start_time
from hourbook.operators.lookback import Lookback
from hourbook.operators.matching import with_logged_flag

SERIES_KEY = ["owner_id", "series_id"]

# IANA zone names that Java resolves but omits from `getAvailableZoneIds`.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def _get_iana_zones_sql(spark: SparkSession) -> str:
    """Return Java's IANA zone names as an SQL list. Spark itself would also accept offsets and abbreviations."""
    available_zones = spark._jvm.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return ", ".join(
        f"'{zone}'"
        for zone in (*available_zones, *_UNLISTED_ZONES)
        if not zone.startswith("SystemV/")
    )


def series_validation_error(spark: SparkSession) -> Column:
    """Return the reason a series cannot be expanded, or null if it is valid."""
    is_known_zone = expr(f"time_zone IN ({_get_iana_zones_sql(spark)})")
    return (
        when(col("first_start").isNull(), "no_start")
        .when(coalesce("every_days", lit(0)) < 1, "no_step")
        .when(col("length_minutes").isNull(), "no_length")
        .when(~is_known_zone.eqNullSafe(True), "unknown_zone")
    )


def invalid_series(series: DataFrame) -> DataFrame:
    """Return the invalid series that `expand_series` skips, each with its `reason`."""
    validated = series.withColumn(
        "reason", series_validation_error(series.sparkSession)
    )
    return validated.dropna(subset="reason").dropDuplicates(SERIES_KEY)


def expand_series(series: DataFrame, horizon: datetime) -> DataFrame:
    """Return one row per occurrence that starts before the wall-clock time `horizon`.

    Intervals are added in wall-clock time, so a meeting keeps its local hour across DST transitions.
    """
    inclusive_horizon = lit((horizon - timedelta(microseconds=1)).isoformat()).cast(
        "timestamp_ntz"
    )
    max_start = least("repeat_until", inclusive_horizon)
    last_occurrence_no = floor(
        extract(lit("DAY"), max_start - col("first_start")) / col("every_days")
    ).cast("int")
    local_start = col("first_start") + make_dt_interval(
        col("occurrence_no") * col("every_days")
    )
    duration_micros = col("length_minutes").cast("bigint") * 60 * MICROS_PER_SECOND
    return (
        series.filter(
            series_validation_error(series.sparkSession).isNull()
            & (col("first_start") <= max_start)
        )
        .dropDuplicates(SERIES_KEY)
        .withColumn("occurrence_no", explode(sequence(lit(0), last_occurrence_no)))
        .withColumn("start_tm", localize_timestamp(local_start, "time_zone"))
        .select(
            *SERIES_KEY,
            "occurrence_no",
            "summary",
            "start_tm",
            add_micros("start_tm", duration_micros).alias("end_tm"),
        )
    )


def occurrence_status(
    series: DataFrame, events: DataFrame, entries: DataFrame, window: Lookback
) -> DataFrame:
    """Classify each occurrence planned in the window as deleted, not eligible, unlogged or logged."""
    in_window = (col("planned_start") >= window.events_from) & (
        col("planned_start") < window.as_of
    )
    # A one-day margin is enough because no time zone is a full day ahead of UTC.
    horizon = window.as_of.astimezone(UTC).replace(tzinfo=None) + timedelta(days=1)
    planned = expand_series(series, horizon).select(
        *SERIES_KEY, "occurrence_no", col("start_tm").alias("planned_start")
    )
    event_struct = struct(
        "event_id",
        parse_start_time().alias("start_tm"),
        "summary",
        is_eligible().alias("is_eligible"),
    )
    occurrence_key = [*SERIES_KEY, "planned_start"]
    actual_events = (
        events.filter(col("recurring_event_id").isNotNull())
        .withColumnRenamed("recurring_event_id", "series_id")
        .withColumn("planned_start", parse_timestamp("original_start_time.date_time"))
        .filter(in_window)
        .groupBy(*occurrence_key)
        .agg(min_by(event_struct, "event_id").alias("event"))
        .select(*occurrence_key, "event.*")
    )
    status = (
        when(col("event_id").isNull(), "deleted")
        .when(~col("is_eligible"), "not_eligible")
        .when(col("is_logged"), "logged")
        .otherwise("unlogged")
    )
    joined = planned.filter(in_window).join(
        with_logged_flag(actual_events, entries), occurrence_key, "left"
    )
    return joined.select(
        *SERIES_KEY,
        "occurrence_no",
        "planned_start",
        "event_id",
        status.alias("occurrence_status"),
        seconds_between("planned_start", "start_tm").alias("moved_seconds"),
    )
