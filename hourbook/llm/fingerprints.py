"""Document fingerprints as bottom-k sketches of shingle hashes (Broder, 1997; Beyer et al., 2007).

A sketch is the sorted array of the k smallest distinct 63-bit hashes. Sketches are mergeable, so long texts are
sketched in chunks and document sketches can be combined into per-source sketches. Merging and estimation are column
expressions, and estimates are exact for sets with fewer than k shingles.

Edge cases: text that is null or has no words yields an empty sketch. Two empty sketches have similarity 1, and an empty
sketch is contained in any other. Rows are sketched independently, so ids and duplicate rows have no effect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    row_number,
    sort_array,
    transform,
    try_divide,
    when,
)

from hourbook.llm.batches import make_arrow_udf
from hourbook.llm.shingles import shingle_hashes

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Sketches of `size` hashes over ASCII-lowercased shingles of `shingle_words` words. Error scales as 1 / sqrt(size)."""

    size: int = 128
    shingle_words: int = 5

    def sketch(self, text: Column) -> Column:
        """Compute the bottom-k sketch of `text`."""
        sketch_udf = make_arrow_udf(
            partial(_compute_sketch, size=self.size, width=self.shingle_words),
            "array<bigint>",
        )
        return sketch_udf(coalesce(text, lit("")).cast("binary"))

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return F.slice(sort_array(array_union(left, right)), 1, self.size)

    def merge_by(self, sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge the `sketch` column, grouped by `keys`. No task retains or shuffles more than k hashes per group."""
        hashes_df = sketches_df.select(
            *keys, explode_outer("sketch").alias("_hash")
        ).distinct()
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(asc_nulls_last("_hash"))
        )
        bottom_k_df = hashes_df.withColumn("_rank", rank).filter(
            col("_rank") <= self.size
        )
        return bottom_k_df.groupBy(*keys).agg(
            sort_array(collect_list("_hash")).alias("sketch")
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their sketches."""
        sample_size = self._comparable(array_union(left, right), left, right)
        return coalesce(
            try_divide(array_size(array_intersect(left, right)), sample_size), lit(1.0)
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of `query` shingles found in `reference`; null if `query` is too small by comparison."""
        fraction = try_divide(
            array_size(array_intersect(query, reference)),
            self._comparable(query, query, reference),
        )
        return when(array_size(query) == 0, 1.0).otherwise(fraction)

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        estimate = try_divide(
            lit((self.size - 1) * float(_MAX_HASH)), get(sketch, self.size - 1)
        )
        return coalesce(estimate, array_size(sketch).cast("double"))

    def _comparable(self, hashes: Column, left: Column, right: Column) -> Column:
        """Count the `hashes` within the hash range that both sketches fully cover."""
        threshold = least(
            get(left, self.size - 1), get(right, self.size - 1), lit(_MAX_HASH)
        )
        return array_size(F.filter(hashes, lambda value: value <= threshold))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _compute_sketch(text: bytes, size: int, width: int) -> np.ndarray:
    sketch = np.empty(0, np.int64)
    for hashes in shingle_hashes(text.lower(), width):
        sketch = np.union1d(sketch, (hashes >> 1).view(np.int64))[:size].copy()
    return sketch
