"""Bloom filter helpers for processing a few keys of a wide table without a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum Bloom filter size in 64-bit words. With five million keys, the false positive rate is about 2%.
_FILTER_WORDS = 2**20


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches for `keys_df` and definite non-matches, using a Bloom filter.

    Rows with equal keys, including null keys, go to the same output. `df` is scanned once per output but never
    shuffled. The filter size is bounded, so more keys only increase the false positive rate.
    """
    hashes = keys_df.select(
        xxhash64(
            *(col(name).cast(df.schema[name].dataType) for name in keys_df.columns)
        )
    )
    return _split(df, keys_df.columns, hashes.toDF("hash"))


def deduplicate(
    df: DataFrame, keys: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Deduplicate `df` on `keys`, shuffling only key hashes and the full rows of possible duplicates.

    If `df` is a subset of a `source` whose keys are cheaper to read, duplicate keys are detected in `source`.
    """
    hash_counts = (
        (df if source is None else source)
        .groupBy(xxhash64(*keys).alias("hash"))
        .count()
    )
    candidates_df, unique_df = _split(df, keys, hash_counts.filter("count > 1"))
    return unique_df.unionByName(candidates_df.dropDuplicates(list(keys)))


def _split(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word_index, bitmask = _probe(col("hash"))
    bloom_filter = broadcast(
        hashes.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    word_index, bitmask = _probe(xxhash64(*keys))
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _probe(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the bitmask of its three positions in that word."""
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    )
    mask1, mask2, mask3 = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return pmod(key_hash, lit(_FILTER_WORDS)), mask1.bitwiseOR(mask2).bitwiseOR(mask3)
