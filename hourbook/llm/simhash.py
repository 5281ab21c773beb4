"""Near-duplicate detection using SimHash (Charikar, 2002) and a deletion-variant index (Zhang et al., 2013).

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment differs by at
most one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard. An equi-join on these
variants finds all candidate pairs, which are then verified. Only distinct fingerprints are indexed. Hot buckets are
split again on the bits their members do not share, which avoids self-joining large buckets without losing any matches.

Edge cases: text that is null or has no words gets fingerprint zero and is matched normally. Duplicate rows count as one
document. A group whose ids are all null has a null `component_id`. An empty table produces an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from hourbook.llm.batches import make_arrow_udf
from hourbook.llm.components import find_connected_components
from hourbook.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    document_key,
    document_order,
    text_or_empty,
)
from hourbook.llm.shingles import shingle_hashes
from hourbook.scale.bounds import broadcast_if_small
from hourbook.scale.checkpoints import materialize
from hourbook.scale.joins import join_null_safe

BITS = 64

# `mask` selects the bits shared by a bucket's members, and `signature` holds their values. A pair with an identical
# segment matches on all its variants, so variants after the first only emit pairs that differ in the `flipped` bits.
_BUCKET_KEY = ["signature", "mask", "flipped"]


@dataclass(frozen=True)
class SimHash:
    """Matches documents whose fingerprints are within Hamming distance `max_distance`.

    Fingerprints are computed from shingles of `shingle_words` words after ASCII lowercasing.
    Buckets larger than `max_bucket` are split to limit skew. This does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    max_bucket: int = 256

    def fingerprint(self, text: Column) -> Column:
        """Compute a 64-bit fingerprint in which each bit is set if it is set in over half of the shingle hashes."""
        return make_arrow_udf(
            partial(_compute_fingerprint, width=self.shingle_words), "bigint"
        )(text.cast("binary"))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return all fingerprint pairs (`low`, `high`) within `max_distance`, possibly with duplicates.

        The input must be materialized and have distinct `fingerprint` values.
        """
        empty_mask = lit(0).cast("bigint")
        members = fingerprints.select(
            "fingerprint", empty_mask.alias("mask"), empty_mask.alias("flipped")
        )
        is_splittable = bit_count("mask") <= BITS - 2 * self._segment_count
        pair_dfs = []
        while True:
            index = self._variants(members)
            bucket_sizes = index.groupBy(*_BUCKET_KEY).count()
            hot_buckets = materialize(
                bucket_sizes.filter(
                    (col("count") > self.max_bucket) & is_splittable
                ).select(*_BUCKET_KEY)
            )
            if hot_buckets.isEmpty():
                return reduce(DataFrame.union, pair_dfs, self._verified_pairs(index))
            hot_buckets = broadcast_if_small(hot_buckets)
            pair_dfs.append(
                self._verified_pairs(index.join(hot_buckets, _BUCKET_KEY, "left_anti"))
            )
            members = materialize(
                index.join(hot_buckets, _BUCKET_KEY, "left_semi").distinct()
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Group near-duplicate documents into connected components.

        Each row gets its `fingerprint`, the minimum id in its component (`component_id`), and an `is_first` flag that
        marks the component's first document.
        """
        fingerprints = materialize(
            docs.select(
                *document_key(), self.fingerprint(text_or_empty()).alias("fingerprint")
            )
        )
        sort_key = struct(*document_order())
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = find_connected_components(self.links(distinct)).withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        first_docs = with_roots.groupBy("root").agg(F.min("first").alias("first"))
        first_by_fingerprint = join_null_safe(
            with_roots.drop("first"), first_docs, ["root"]
        )
        return fingerprints.join(first_by_fingerprint, "fingerprint").select(
            *DOCUMENT_KEY,
            "fingerprint",
            col("first.doc_id").alias("component_id"),
            (sort_key == col("first")).alias("is_first"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the first row of each group unchanged. If a document has several rows, keep the lowest row hash."""
        doc_counts = materialize(
            self.groups(docs).groupBy(*DOCUMENT_KEY, "is_first").count()
        )
        unique_rows = join_document_results(
            docs, doc_counts.filter("NOT is_first OR count > 1"), "left_anti"
        ).select("row.*")
        duplicated_docs = doc_counts.filter("is_first AND count > 1")
        if duplicated_docs.isEmpty():
            return unique_rows
        rows_by_doc = join_document_results(docs, duplicated_docs, "left_semi").groupBy(
            *DOCUMENT_KEY
        )
        return unique_rows.union(
            rows_by_doc.agg(min_by("row", xxhash64("row")).alias("row")).select("row.*")
        )

    @property
    def _segment_count(self) -> int:
        return self.max_distance // 2 + 1

    def _variants(self, members: DataFrame) -> DataFrame:
        """Assign the bits outside each member's `mask` to segments round-robin and emit one row per segment variant.

        When `max_distance` is even, a pair that differs by two bits in all other segments must match exactly in the
        last one, so that segment needs no wildcard.
        """
        n_segments = self._segment_count
        all_bits = expr(
            f"transform(sequence(0, {BITS - 1}), bit -> shiftleft(1L, bit))"
        )
        unmasked_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(col("mask")) == 0)
        segments = (
            members.withColumn("segment", explode(lit(list(range(n_segments)))))
            .withColumn(
                "bits",
                F.filter(
                    unmasked_bits, lambda _, index: index % n_segments == col("segment")
                ),
            )
            .withColumn(
                "whole",
                aggregate("bits", col("mask"), lambda mask, bit: mask.bitwiseOR(bit)),
            )
        )
        wildcards = when(2 * col("segment") < self.max_distance, col("bits")).otherwise(
            expr("array(0L)")
        )
        variants = segments.select(
            "fingerprint",
            "whole",
            "flipped",
            posexplode(wildcards).alias("turn", "wildcard"),
        )
        return variants.selectExpr(
            "fingerprint",
            "fingerprint & (whole ^ wildcard) AS signature",
            "whole ^ wildcard AS mask",
            "flipped | if(turn = 0, 0L, wildcard) AS flipped",
        )

    def _verified_pairs(self, index: DataFrame) -> DataFrame:
        low_df, high_df = (
            index.withColumnRenamed("fingerprint", name) for name in ("low", "high")
        )
        is_match = f"low < high AND bit_count(low ^ high) <= {self.max_distance} AND ((low ^ high) & flipped) = flipped"
        return low_df.join(high_df, _BUCKET_KEY).filter(is_match).select("low", "high")


def _compute_fingerprint(text: bytes, width: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for hashes in shingle_hashes(text.lower(), width):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])
