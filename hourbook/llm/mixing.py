"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source gets a target word count and is first repeated for as many full epochs as fit. To fill the remainder, its
documents are sorted by an exponential key divided by their quality, and the prefix whose cumulative size comes closest
to the target is selected. The plan is just two numbers per source, `epochs` and `last_key`, so no text is sorted.

Edge cases: null text has no words, and documents without words are excluded. Null is treated as a regular source.
Duplicate rows all count toward their source's size; they share a key, and tied rows are selected or skipped together.
A null, NaN or very small quality is clamped to `MIN_QUALITY`. Empty input gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    ln,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hourbook.llm.corpus import WORD_PATTERN, document_key, text_or_empty
from hourbook.scale.bounds import broadcast_if_small
from hourbook.scale.checkpoints import materialize
from hourbook.scale.joins import join_null_safe
from hourbook.scale.ordered import (
    OrderedGroups,
    agg_following,
    agg_preceding,
    with_position,
)

MIN_QUALITY = 1e-6


def prose_quality() -> Column:
    """Return the default quality score: the fraction of characters that are not ASCII digits or punctuation."""
    return 1 - try_divide(regexp_count("text", lit(r"[!-@\[-`{-~]")), length("text"))


@dataclass(frozen=True)
class Mixture:
    """Configuration for deterministically sampling a mix of documents with `doc_id`, `text` and `source`.

    `weights` is either a mapping from source to weight, which excludes unlisted sources, or a sequence assigned to
    the sources round-robin, in code point order with null last. The total word budget is `budget` times the corpus
    word count. Each target is capped at `max_epochs` times its source's size, and the excess is redistributed to the
    other sources by weight. `quality` is an expression over a document's columns.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 3.0
    quality: Column | None = None
    seed: int = 0

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return each row's `size`, number of `copies` and words `taken`, plus its `source_size` and source `target`."""
        doc_stats = self._measure(docs)
        copies = when(col("size") > 0, _copy_count()).otherwise(0)
        return join_null_safe(doc_stats, self._plan(doc_stats), ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the sampled mix, with each row of `docs` emitted unchanged once per allocated copy."""
        keyed_docs = docs.filter(col("text").rlike(WORD_PATTERN)).select(
            struct("*").alias("row"), "source", self._key()
        )
        with_plan = join_null_safe(
            keyed_docs, self._plan(self._measure(docs)), ["source"]
        )
        return with_plan.select(
            "row", explode(array_repeat(lit(0), _copy_count()))
        ).select("row.*")

    def _key(self) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(self.seed), *document_key()), 12) + 0.5
        ) / 2**52
        quality = (
            prose_quality() if self.quality is None else self.quality.cast("double")
        )
        return (
            -ln(uniform) / greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))
        ).alias("key")

    def _measure(self, docs: DataFrame) -> DataFrame:
        word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
        return materialize(
            docs.select("doc_id", "source", word_count.alias("size"), self._key())
        )

    def _plan(self, doc_stats: DataFrame) -> DataFrame:
        """Return each source's size, target, full `epochs` and `last_key`, the inclusive cutoff for an extra copy."""
        targets = materialize(
            self._targets(
                doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
        sizes_by_key = materialize(
            doc_stats.groupBy("source", "key").agg(F.sum("size").alias("size"))
        )
        running_totals = (
            OrderedGroups.of(sizes_by_key, ["source"], ["key"])
            .with_running(earlier=agg_preceding(F.sum, "size"))
            .rows
        )
        remaining_words = col("target") - col("epochs") * col("source_size")
        cutoff_keys = (
            join_null_safe(running_totals, broadcast_if_small(targets), ["source"])
            .filter(coalesce("earlier", lit(0)) + col("size") / 2 < remaining_words)
            .groupBy("source")
            .agg(F.max("key").alias("last_key"))
        )
        return broadcast_if_small(
            materialize(join_null_safe(targets, cutoff_keys, ["source"], "left"))
        )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Allocate the word budget across sources using non-iterative water-filling.

        Sources reach their caps in order of cap / weight. For each source, assume that all earlier sources are capped
        and compute the words per unit of weight left for the rest. The maximum of these values is the true fill level.
        """
        sources = self._weighted(materialize(sources)).withColumn(
            "cap", col("source_size") * float(self.max_epochs)
        )
        word_budget = self.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
        ordered_sources = OrderedGroups.of(
            sources.filter("weight > 0"), [], [col("cap") / col("weight"), "source"]
        )
        running_totals = ordered_sources.with_running(
            capped=agg_preceding(F.sum, "cap"), later=agg_following(F.sum, "weight")
        ).rows.fillna(0)
        fill_level = (
            running_totals.agg(
                F.max((word_budget - col("capped")) / (col("weight") + col("later")))
            ).first()[0]
            or 0.0
        )
        target = least("cap", col("weight") * fill_level)
        epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
        return sources.select(
            "source", "source_size", target.alias("target"), epochs.alias("epochs")
        )

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weight_cases = (
                when(col("source").eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
        weight_array = lit([float(weight) for weight in self.weights])
        indexed_sources = with_position(
            sources, [], [col("source").isNull(), "source"], "turn"
        )
        return materialize(
            indexed_sources.withColumn(
                "weight", weight_array[col("turn") % len(self.weights)]
            )
        )


def _copy_count() -> Column:
    return (col("epochs") + when(col("key") <= col("last_key"), 1).otherwise(0)).cast(
        "int"
    )
