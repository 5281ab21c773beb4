"""Deduplicate lines across documents.

Line hashes are range-partitioned and sorted by document and position. A single pass over each group of equal hashes
flags the first occurrence in each document and in the corpus, and the keep/drop decisions are joined back to the
documents as bitmaps. Hot lines, which are frequent enough to skew a partition, use map-side aggregation instead.

Text is split on line feeds. Lines are compared by a 128-bit hash after trimming whitespace and lowercasing A-Z.
Edge cases: null or empty text counts as one blank line and is left unchanged. Duplicate rows count as one
document and all receive the same edits. Empty input gives empty output.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    bit_get,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    expr,
    flatten,
    lag,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from hourbook.llm.corpus import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    join_document_results,
    document_key,
    document_order,
    text_or_empty,
)
from hourbook.scale.bounds import broadcast_if_small, get_shuffle_partitions
from hourbook.scale.checkpoints import materialize

_LINE_KEY = ["line_hash", "line_check"]
_WORD_BITS = 64
# A line is hot if it accounts for at least a quarter of one range partition's share of the sample.
# This only affects how the line is counted, not whether it is dropped.
_SAMPLES_PER_RANGE = 400
_HOT_LINE_MIN_SAMPLES = 100


@dataclass(frozen=True)
class LineDedup:
    """Drops lines of at least `min_chars` characters that appear in at least `min_documents` documents.

    With `keep_first`, the first occurrence of each such line in the corpus is kept.
    """

    min_documents: int = 2
    keep_first: bool = True
    min_chars: int = 1

    def keep_bitmaps(self, docs: DataFrame) -> DataFrame:
        """Compute a `keep_bitmap` for each document with at least one dropped line.

        The bitmap is a sorted array of (`word`, `bits`), where bit b of word w is set if line 64 * w + b is kept.
        Words with all bits set are omitted.
        """
        occurrences = materialize(self._occurrences(docs))
        hot_lines = broadcast_if_small(materialize(_find_hot_lines(occurrences)))
        with_counts = _count_in_range_partitions(
            occurrences.join(hot_lines, _LINE_KEY, "left_anti")
        ).unionByName(
            _count_hot_lines(occurrences.join(hot_lines, _LINE_KEY, "left_semi"))
        )
        dropped_lines = with_counts.filter(
            (col("n_documents") >= self.min_documents)
            & ~(col("is_first") & self.keep_first)
        )
        return (
            dropped_lines.groupBy(
                *DOCUMENT_KEY, expr(f"int(position div {_WORD_BITS})").alias("word")
            )
            .agg(expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS}))").alias("bits"))
            .groupBy(*DOCUMENT_KEY)
            .agg(sort_array(collect_list(struct("word", "bits"))).alias("keep_bitmap"))
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return every row of `docs` with duplicate lines removed from `text`, plus `n_lines` and `n_dropped`."""
        with_lines = join_document_results(docs, self.keep_bitmaps(docs)).withColumn(
            "lines", split(text_or_empty("row.text"), "\n")
        )
        deduplicated = with_lines.withColumn(
            "kept", _filter_lines_by_bitmap(col("lines"), col("keep_bitmap"))
        )
        row = (
            col("row")
            .withField("text", coalesce(array_join("kept", "\n"), "row.text"))
            .withField("n_lines", array_size("lines").cast("bigint"))
            .withField(
                "n_dropped",
                coalesce(array_size("lines") - array_size("kept"), lit(0)).cast(
                    "bigint"
                ),
            )
        )
        return deduplicated.select(row.alias("row")).select("row.*")

    def _occurrences(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(*document_key(), "text")
        lines = texts.select(
            *DOCUMENT_KEY,
            posexplode(split(text_or_empty(), "\n")).alias("position", "line"),
        )
        trimmed = lines.withColumn("line", btrim("line", lit(WHITE_SPACE)))
        # `lower` is much faster than `translate` but also lowercases non-ASCII letters, so use it only on ASCII lines.
        lowercased = when(
            octet_length("line") == length("line"), lower("line")
        ).otherwise(translate("line", string.ascii_uppercase, string.ascii_lowercase))
        normalized = trimmed.filter(length("line") >= self.min_chars).withColumn(
            "line", lowercased
        )
        hashes = xxhash64("line").alias("line_hash"), xxhash64(lit(1), "line").alias(
            "line_check"
        )
        return normalized.select(*hashes, *DOCUMENT_KEY, "position")


def _find_hot_lines(occurrences: DataFrame) -> DataFrame:
    sample_size = _SAMPLES_PER_RANGE * get_shuffle_partitions(occurrences.sparkSession)
    sample = occurrences.sample(
        sample_size / max(occurrences.count(), sample_size), seed=0
    )
    return (
        sample.groupBy(*_LINE_KEY)
        .count()
        .filter(col("count") >= _HOT_LINE_MIN_SAMPLES)
        .select(*_LINE_KEY)
    )


def _count_in_range_partitions(occurrences: DataFrame) -> DataFrame:
    """Compute `n_documents` and `is_first` for each occurrence using a sorted window per line."""
    line_window = Window.partitionBy(*_LINE_KEY).orderBy(
        col("doc_id").asc_nulls_last(), "text_hash", "position"
    )
    with_previous = occurrences.repartitionByRange(*_LINE_KEY).withColumn(
        "previous", lag(struct(*DOCUMENT_KEY)).over(line_window)
    )
    is_first_in_document = ~col("previous").eqNullSafe(struct(*DOCUMENT_KEY))
    unbounded_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return with_previous.select(
        *DOCUMENT_KEY,
        "position",
        count_if(is_first_in_document).over(unbounded_window).alias("n_documents"),
        col("previous").isNull().alias("is_first"),
    )


def _count_hot_lines(occurrences: DataFrame) -> DataFrame:
    """Compute `n_documents` and `is_first` for hot lines without shuffling a line's occurrences to one partition."""
    sort_key = struct(*document_order(), "position")
    line_stats = occurrences.groupBy(*_LINE_KEY).agg(
        count_distinct(struct(*DOCUMENT_KEY)).alias("n_documents"),
        F.min(sort_key).alias("first"),
    )
    joined = occurrences.join(broadcast_if_small(materialize(line_stats)), _LINE_KEY)
    return joined.select(
        *DOCUMENT_KEY,
        "position",
        "n_documents",
        (sort_key == col("first")).alias("is_first"),
    )


def _filter_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    """Return the lines kept by `bitmap`, or null if the bitmap is null.

    The bitmap is sparse, so each entry handles all lines up to the next entry and keeps those beyond its own 64 bits.
    """
    starts = transform(bitmap, lambda entry: entry["word"] * _WORD_BITS)
    stops = array_append(F.slice(starts, 2, array_size(bitmap)), array_size(lines))

    def filter_segment(entry: Column, stop: Column) -> Column:
        start = entry["word"] * _WORD_BITS
        return F.filter(
            F.slice(lines, start + 1, stop - start),
            lambda _, index: when(
                index < _WORD_BITS, bit_get(entry["bits"], index) == 1
            ).otherwise(True),
        )

    return concat(
        F.slice(lines, 1, starts[0]), flatten(zip_with(bitmap, stops, filter_segment))
    )
