"""Size checks for data that is broadcast or collected to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

BROADCAST_LIMIT_SETTING = "spark.hourbook.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast_limit(df: DataFrame) -> bool:
    """Return whether `df` fits the broadcast limit. This triggers a scan, so pass a stored or materialized DataFrame."""
    row_size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[
        0
    ] <= get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the limit. Otherwise fall back to a shuffle join, where AQE handles skew."""
    return broadcast(df) if fits_broadcast_limit(df) else df


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24L + 8L * coalesce(array_size({expr}), 0)"
    if isinstance(data_type, ArrayType):
        item_size_sql = _byte_size_sql("item", data_type.elementType)
        return f"24L + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size_sql}), 0)"
    return "8L"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_column_bounds(df: DataFrame, column: str) -> tuple[Column, Column] | None:
    """Return a column's min and max as literals for data skipping, or None if it has no non-null values."""
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    value = unix_micros(column) if is_timestamp else col(column)
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return None
    lower, upper = lit(min_value), lit(max_value)
    return (
        (timestamp_micros(lower), timestamp_micros(upper))
        if is_timestamp
        else (lower, upper)
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising ValueError if it has more than `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return rows
