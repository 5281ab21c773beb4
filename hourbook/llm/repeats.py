"""Exact substring deduplication using a distributed suffix array (based on Lee et al., 2022).

A window is the first `length` bytes of a suffix, within one document. A byte is removed if it is covered by a window
that also occurs earlier in the corpus. Shuffling every suffix would multiply the data volume, so suffixes are
partitioned by anchor (see `suffix_sort`):

1. Shuffle only the anchor hashes. A window with a unique anchor cannot be a duplicate; the others are candidates.
2. Partition candidate windows by anchor, combining adjacent windows into one text segment. Each task sorts its windows
   by their bytes and marks the earliest in each run of equal windows as the first occurrence.
3. Exclude hot anchors (those with too many segments) from that shuffle. Deduplicate their segments and split the rest
   using longer anchors. The longest anchor is the whole window, which guarantees termination.
4. Remove the candidates that are not first occurrences.

Hashes are only used to route windows, so the result is exact. Edge cases: null text is treated as empty. Duplicate rows
count as one document: they are not matched against each other and receive the same edits. Documents with a null id sort
last. An empty table produces an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    struct,
    substring,
    transform,
    zip_with,
)

from hourbook.llm.batches import (
    make_arrow_udf,
    batch_by_size,
    is_duplicated,
    iter_rows,
    is_run_start,
)
from hourbook.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    document_order,
    text_or_empty,
)
from hourbook.llm.suffix_sort import (
    SHALLOW_DEPTH,
    WORD_BYTES,
    WindowRuns,
    SuffixArray,
    anchored_runs,
)
from hourbook.scale.bounds import (
    broadcast_if_small,
    fits_broadcast_limit,
    get_shuffle_partitions,
)
from hourbook.scale.checkpoints import materialize
from hourbook.scale.joins import join_null_safe

# Per-task memory limits: bytes of source text per anchor bucket, anchors per batch, and segments per batch.
_BUCKET_BYTES = 1 << 26
_BATCH_ANCHORS = 1 << 19
_BATCH_SEGMENTS = 1 << 11

# An id with more rows than this is treated as a hot key.
_HOT_ID_THRESHOLD = 1_000

# Sentinel anchor for windows that are already known to be candidates.
_CANDIDATE = 0

_SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"
_BUCKET_SCHEMA = "bucket int, anchor array<bigint>, holder array<bigint>, start array<int>, size array<int>"
_SEGMENT_SCHEMA = "anchor bigint, lead bigint, doc_id bigint, text_hash bigint, start bigint, bytes binary"
_WINDOWS_SCHEMA = "doc_id bigint, text_hash bigint, windows bigint"


@dataclass(frozen=True)
class RepeatRemover:
    """Finds and removes repeated substrings of at least `length` UTF-8 bytes.

    Anchors with more than `max_segments` segments are split to limit skew. This does not affect results.
    """

    length: int = 100
    max_segments: int = 1_000

    def __post_init__(self):
        if self.length < SHALLOW_DEPTH:
            raise ValueError(f"Repeats must be at least {SHALLOW_DEPTH} bytes long.")

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return the sorted, merged byte `spans` [`start`, `stop`) to remove from each document that has candidates."""
        texts = _select_text_bytes(docs)
        return self._spans(
            texts.join(
                broadcast_if_small(self._suspect_ranges(texts, _bucket_count(texts))),
                "holder",
            )
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_bytes`, removed `spans` and `kept` bytes. A span may split a UTF-8 character.

        A large corpus remains cached; call `spark.catalog.clearCache()` after writing the result to release it.
        """
        with_spans = self._with_spans(_select_text_bytes(docs)).withColumn(
            "spans", coalesce("spans", array())
        )
        starts = array_prepend("spans.stop", lit(0).cast("bigint"))
        stops = array_append("spans.start", F.length("bytes").cast("bigint"))
        slices = zip_with(
            starts, stops, lambda start, stop: _slice_bytes(start, stop).cast("string")
        )
        retained_bytes = array_join(slices, "").cast("binary")
        return with_spans.select(
            "doc_id",
            F.length("bytes").cast("bigint").alias("n_bytes"),
            "spans",
            retained_bytes.alias("kept"),
        )

    @property
    def _anchor_lengths(self) -> list[int]:
        """Anchor lengths to try, in ascending order.

        Short anchors cover more windows, while long ones produce fewer chance matches. The first length balances both.
        """
        word_counts = (
            max(int(self.length * fraction) // WORD_BYTES, 1)
            for fraction in (1 / 3, 5 / 6)
        )
        return sorted({*(WORD_BYTES * n_words for n_words in word_counts), self.length})

    def _with_spans(self, texts: DataFrame) -> DataFrame:
        """Join texts to their candidate ranges and then their spans, shuffling texts once if broadcast is not possible.

        That requires fixed partitioning, so a table with a hot id falls back to joins that AQE can split for skew.
        """
        buckets = _bucket_count(texts)
        ranges = self._suspect_ranges(texts, buckets)
        if (
            fits_broadcast_limit(ranges)
            or not texts.groupBy("doc_id")
            .count()
            .filter(col("count") > _HOT_ID_THRESHOLD)
            .isEmpty()
        ):
            spans = materialize(
                self._spans(texts.join(broadcast_if_small(ranges), "holder"))
            )
            return join_null_safe(
                texts, broadcast_if_small(spans), DOCUMENT_KEY, "left"
            )

        def copartition_with_texts(df: DataFrame) -> DataFrame:
            return df.repartition(buckets, "holder").hint("shuffle_hash")

        # Partitions that do not fit in the cache are re-read from the same shuffle files. The unique `mark` column
        # prevents later calls from reusing this cache entry.
        tagged_texts = texts.repartition(buckets, "holder").withColumn(
            "mark", lit(uuid.uuid4().hex)
        )
        cached_texts = tagged_texts.persist(StorageLevel.MEMORY_ONLY)
        spans = materialize(
            self._spans(cached_texts.join(copartition_with_texts(ranges), "holder"))
        )
        keyed_spans = copartition_with_texts(
            spans.select(
                _anchor_doc_key(), struct(*DOCUMENT_KEY).alias("document"), "spans"
            )
        )
        # Use `between` because an equality predicate would become part of the join key and trigger another shuffle.
        is_same_doc = struct(*DOCUMENT_KEY).between(col("document"), col("document"))
        return cached_texts.join(
            keyed_spans,
            (cached_texts["holder"] == keyed_spans["holder"]) & is_same_doc,
            "left",
        )

    def _suspect_ranges(self, texts: DataFrame, buckets: int) -> DataFrame:
        """Return the merged `ranges` of candidate windows for each `holder` key."""
        partition_anchors = partial(
            _partition_anchors,
            length=self.length,
            anchor_length=self._anchor_lengths[0],
            buckets=buckets,
        )
        return materialize(
            texts.select("holder", "bytes")
            .mapInArrow(partition_anchors, _BUCKET_SCHEMA)
            .repartitionById(buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(_find_duplicate_anchors, "holder bigint, windows bigint")
            .groupBy("holder")
            .agg(
                make_arrow_udf(_merge_packed_ranges, _SPANS_SCHEMA)(
                    collect_set("windows")
                ).alias("ranges")
            )
        )

    def _spans(self, texts: DataFrame) -> DataFrame:
        """Compute the `spans` to remove from texts that are already joined to their candidate `ranges`."""

        def extract_passage(window_range: Column) -> Column:
            start = window_range["start"]
            return struct(
                start.alias("start"),
                _slice_bytes(start, window_range["stop"] + self.length - 1).alias(
                    "bytes"
                ),
            )

        passages = texts.select(
            *DOCUMENT_KEY, inline(transform("ranges", extract_passage))
        )
        candidates = materialize(passages.filter(F.length("bytes") >= self.length))
        ranges = self._windows_of(candidates).withColumnRenamed("windows", "suspect")
        ranges = ranges.unionByName(
            self._first_windows(candidates), allowMissingColumns=True
        )
        spans_udf = make_arrow_udf(
            partial(_compute_removed_spans, length=self.length), _SPANS_SCHEMA
        )
        return ranges.groupBy(*DOCUMENT_KEY).agg(
            spans_udf(collect_set("suspect"), collect_set("windows")).alias("spans")
        )

    def _first_windows(self, passages: DataFrame) -> DataFrame:
        """Return the ranges of `windows` that are first occurrences. `passages` must be materialized."""
        first_occurrences = []
        for anchor_length in self._anchor_lengths:
            extract_segments = partial(
                _extract_segments, length=self.length, anchor_length=anchor_length
            )
            segments = passages.select(*DOCUMENT_KEY, "start", "bytes").mapInArrow(
                extract_segments, _SEGMENT_SCHEMA
            )
            hot_anchors = materialize(
                segments.groupBy("anchor")
                .count()
                .filter(col("count") > self.max_segments)
            )
            if hot_anchors.isEmpty():
                return reduce(DataFrame.union, first_occurrences, self._sort(segments))
            hot_anchors = broadcast_if_small(hot_anchors)
            first_occurrences.append(
                self._sort(segments.join(hot_anchors, "anchor", "left_anti"))
            )
            earliest = F.min(struct(*document_order(), "start")).alias("earliest")
            deduplicated = (
                segments.join(hot_anchors, "anchor", "left_semi")
                .groupBy("bytes")
                .agg(earliest)
            )
            passages = materialize(deduplicated.select("earliest.*", "bytes"))
        return reduce(DataFrame.union, first_occurrences, self._windows_of(passages))

    def _sort(self, segments: DataFrame) -> DataFrame:
        sorted_segments = segments.repartition("anchor").sortWithinPartitions(
            "anchor", *document_order(), "start"
        )
        return sorted_segments.mapInArrow(
            partial(_find_first_occurrences, length=self.length), _WINDOWS_SCHEMA
        )

    def _windows_of(self, passages: DataFrame) -> DataFrame:
        stop = col("start") + F.length("bytes") - self.length + 1
        return passages.select(
            *DOCUMENT_KEY, _pack_range(col("start"), stop).alias("windows")
        )


def _anchor_doc_key() -> Column:
    """Key an anchor's document by id, or by text hash if the id is null. Shared ids only add extra candidates."""
    return coalesce(*DOCUMENT_KEY).alias("holder")


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        *document_key(), text_or_empty().cast("binary").alias("bytes")
    ).select("*", _anchor_doc_key())


def _bucket_count(texts: DataFrame) -> int:
    total_bytes = texts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    return max(get_shuffle_partitions(texts.sparkSession), total_bytes // _BUCKET_BYTES)


def _slice_bytes(start: Column, stop: Column) -> Column:
    return substring("bytes", (start + 1).cast("int"), (stop - start).cast("int"))


def _pack_range(
    start: Column | np.ndarray, stop: Column | np.ndarray
) -> Column | np.ndarray:
    """Pack a range into one 64-bit integer, which is cheap to shuffle and aggregate."""
    return start * 2**32 + stop


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _merge_packed_ranges(packed: Iterable[int]) -> list[tuple[int, int]]:
    return _merge_ranges(divmod(packed_range, 2**32) for packed_range in packed)


def _compute_removed_spans(
    suspects: list[int], firsts: list[int], length: int
) -> list[tuple[int, int]]:
    # First occurrences are a subset of the candidates, so pairing up the sorted bounds of both gives the difference.
    bounds = sorted(
        chain(*_merge_packed_ranges(suspects), *_merge_packed_ranges(firsts))
    )
    return _merge_ranges(
        (start, stop + length - 1)
        for start, stop in zip(bounds[::2], bounds[1::2])
        if start < stop
    )


def _merge_adjacent_ranges(
    keys: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each range into the previous one if they have the same key and are contiguous."""
    is_range_start = is_run_start(keys) | (start != np.roll(stop, 1))
    return (
        keys[is_range_start],
        start[is_range_start],
        stop[np.roll(is_range_start, -1)],
    )


def _partition_anchors(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row of anchors per batch and bucket. Anchors are deduplicated within each batch to avoid hot keys."""
    blocks = (
        (doc_key, runs)
        for batch in batches
        for doc_key, text in iter_rows(batch.columns)
        for runs in anchored_runs(text, length, anchor_length)
    )
    for block_batch in batch_by_size(
        blocks, lambda block: len(block[1].size) + 16, _BATCH_ANCHORS
    ):
        block_keys, block_runs = zip(*block_batch)
        doc_keys = np.repeat(block_keys, [len(part.size) for part in block_runs])
        runs = WindowRuns(*map(np.concatenate, zip(*block_runs)))
        anchors, first_idx, inverse_idx, counts = np.unique_all(runs.anchor)
        is_repeat = counts[inverse_idx] > 1
        candidate_keys, start, stop = _merge_adjacent_ranges(
            doc_keys[is_repeat],
            runs.start[is_repeat],
            (runs.start + runs.size)[is_repeat],
        )
        columns = {
            "anchor": np.append(anchors, np.full(len(candidate_keys), _CANDIDATE)),
            "holder": np.append(doc_keys[first_idx], candidate_keys),
            "start": np.append(runs.start[first_idx], start).astype(np.int32),
            "size": np.append(runs.size[first_idx], stop - start).astype(np.int32),
        }
        bucket = np.append(anchors >> 16, np.arange(len(candidate_keys))) % buckets
        order = np.lexsort((columns["holder"], bucket))
        bucket_starts = np.flatnonzero(is_run_start(bucket[order]))
        offsets = np.append(bucket_starts, len(order)).astype(np.int32)
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values[order])
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {"bucket": bucket[order[bucket_starts]].astype(np.int32), **list_columns}
        )


def _find_duplicate_anchors(bucket: pa.Table) -> pa.Table:
    anchor, doc_keys, start, size = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("anchor", "holder", "start", "size")
    )
    is_candidate = is_duplicated(anchor) | (anchor == _CANDIDATE)
    start = start[is_candidate].astype(np.int64)
    return pa.table(
        {
            "holder": doc_keys[is_candidate],
            "windows": _pack_range(start, start + size[is_candidate]),
        }
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the text segment for each run of windows, with the anchor's byte offset in the segment as `lead`.

    The passages in a batch are concatenated to compute anchors, then each run is clipped to the passage that contains
    its anchor. Identical segments of a passage are deduplicated within each block.
    """
    for passages in batches:
        text = b"".join(passages["bytes"].to_pylist())
        bounds = np.append(0, np.cumsum(pc.binary_length(passages["bytes"]).to_numpy()))
        for runs in anchored_runs(text, length, anchor_length):
            passage_idx = np.searchsorted(bounds, runs.at, side="right") - 1
            start = np.maximum(runs.start, bounds[passage_idx])
            stop = np.minimum(
                runs.start + runs.size + length - 1, bounds[passage_idx + 1]
            )
            valid_idx = np.flatnonzero(stop - start >= length)
            spans = map(slice, start[valid_idx].tolist(), stop[valid_idx].tolist())
            segments = pa.array([text[span] for span in spans], pa.binary())
            codes = segments.dictionary_encode().indices.to_numpy()
            _, first_idx = np.unique(
                _pack_range(passage_idx[valid_idx], codes), return_index=True
            )
            unique_idx = valid_idx[first_idx]
            source_rows = passages.select([*DOCUMENT_KEY, "start"]).take(
                passage_idx[unique_idx]
            )
            yield pa.record_batch(
                {
                    "anchor": runs.anchor[unique_idx],
                    "lead": (runs.at - start)[unique_idx],
                    **{name: source_rows[name] for name in DOCUMENT_KEY},
                    "start": source_rows["start"].to_numpy()
                    + (start - bounds[passage_idx])[unique_idx],
                    "bytes": segments.take(first_idx),
                }
            )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor into small batches without splitting an anchor across batches."""
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_SEGMENTS):
            segments = pa.concat_batches(
                [*pending, batch.slice(offset, _BATCH_SEGMENTS)]
            )
            anchors = segments["anchor"].to_numpy()
            last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
            pending = [segments.slice(last_anchor_start)]
            if last_anchor_start:
                yield segments.slice(0, last_anchor_start)
    yield from pending


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of first-occurrence windows. Segments must be sorted by anchor, then by corpus position."""
    for segments in _rebatch_by_anchor(batches):
        n_windows = pc.binary_length(segments["bytes"]).to_numpy() - length + 1
        segment_idx = np.repeat(np.arange(len(segments)), n_windows)
        window_offsets = (
            np.arange(len(segment_idx))
            - (np.cumsum(n_windows) - n_windows)[segment_idx]
        )
        # Windows can only be equal if they contain the same anchor at the same offset.
        anchor_rank = np.cumsum(is_run_start(segments["anchor"].to_numpy()))
        buckets = (anchor_rank * length - segments["lead"].to_numpy())[
            segment_idx
        ] + window_offsets
        starts = np.arange(len(segment_idx)) + segment_idx * (length - 1)
        suffix_array = SuffixArray(
            b"".join(segments["bytes"].to_pylist()), starts, buckets, length
        )

        first_idx = np.sort(suffix_array.order[suffix_array.is_head])
        doc_offsets = (
            segments["start"].to_numpy()[segment_idx[first_idx]]
            + window_offsets[first_idx]
        )
        row_idx, start, stop = _merge_adjacent_ranges(
            segment_idx[first_idx], doc_offsets, doc_offsets + 1
        )
        yield segments.select(DOCUMENT_KEY).take(row_idx).append_column(
            "windows", pa.array(_pack_range(start, stop))
        )
