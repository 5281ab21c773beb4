"""Replacing personal data with realistic stand-ins, in SQL functions alone.

Every distinct entity of the corpus (see `entities`) draws a surrogate from a keyed hash of itself. A draw is refused if
it equals any real entity of the corpus or another entity's surrogate, and the refused draw again. So different
entities stay different, and all mentions of one entity, in any document and format, get the same surrogate. Given
names and surnames are entities of their own: once a text has introduced a person, either name alone is replaced alike.
The same holds in every other text that has two of that person's names together. A single name in a text that does
neither stays, because many names are also ordinary words.

Odd input: a null text stays null, and a text without personal data is unchanged. Every row gets its own result, and
repeated rows the same one. When two entities draw the same value, the lesser keeps it. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    every,
    explode,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from hourbook.llm.corpus import DOCUMENT_KEY, join_document_results, document_key
from hourbook.llm.entities import (
    ENTITY_KINDS,
    NAME_KIND,
    SurrogateContext,
    EntityKind,
    interleave,
)
from hourbook.llm.person_names import (
    GENDERS,
    capitalised_pairs,
    find_people,
    first_name_genders,
    name_pairs,
    name_words,
)
from hourbook.scale.bounds import broadcast_if_small
from hourbook.scale.checkpoints import materialize
from hourbook.sources.tables import create_empty_df

MAX_ATTEMPTS = 100

_ENTITY_KEY = ["kind", "original"]
_SURROGATE_KEY = ["kind", "surrogate"]
_ALL_KINDS = (*ENTITY_KINDS, NAME_KIND)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Each `mention` by document and `position`, with its `kind` and its entity's `original` value.

    The value is null where a mention looks like its kind but fails the checksum. A first name has a `gender`.
    """
    people = col("people")
    mention = col("mention")
    known = (coalesce(column, array()).alias(column) for column in ("people", "pairs"))
    texts = join_document_results(
        docs.select("doc_id", "text"), _people_by_document(docs)
    ).select(*DOCUMENT_KEY, "row.text", *known)
    found = transform(
        regexp_extract_all(
            "text", _build_mention_pattern(name_words(concat(people, "pairs"))), 0
        ),
        lambda each: struct(
            each.alias("mention"), try_element_at("genders", each).alias("gender")
        ),
    )
    mentions = (
        texts.withColumn("genders", first_name_genders(people))
        .select(*DOCUMENT_KEY, posexplode(found).alias("position", "found"))
        .select(*DOCUMENT_KEY, "position", "found.*")
    )
    kinds = coalesce(
        *(
            when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name)
            for kind in _ALL_KINDS
        )
    )
    return mentions.withColumn("kind", kinds).withColumn(
        "original", _dispatch_by_kind(lambda kind: kind.identify(mention))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A `surrogate` for each `kind` and `original` among mentions: no two alike, and none that is an original."""
    voted = (
        entities.dropna(subset=_ENTITY_KEY)
        .groupBy(*_ENTITY_KEY)
        .agg(_most_common_gender().alias("gender"))
    )
    pending = materialize(voted.withColumn("attempt", lit(0)))
    taken = pending.select("kind", col("original").alias("surrogate"))
    seed = sha2(concat_ws("\0", lit(key), "attempt", *_ENTITY_KEY), 256)
    dice = SurrogateContext(seed, col("attempt"), lit(key), col("gender"))
    surrogate = _dispatch_by_kind(
        lambda kind: kind.invent(col("original"), dice), _get_present_kinds(pending)
    )

    settled = [
        create_empty_df(
            entities.sparkSession, "kind string, original string, surrogate string"
        )
    ]
    for _ in range(MAX_ATTEMPTS):
        if pending.isEmpty():
            return materialize(reduce(DataFrame.unionByName, settled))
        draws = materialize(pending.withColumn("surrogate", surrogate))
        # Late attempts are few, so they look up the taken values rather than shuffle them again.
        clashes = taken.join(
            broadcast_if_small(draws.select(*_SURROGATE_KEY)),
            _SURROGATE_KEY,
            "left_semi",
        )
        granted = materialize(
            draws.unionByName(clashes, allowMissingColumns=True)
            .groupBy(*_SURROGATE_KEY)
            .agg(
                F.min("original").alias("original"),
                every(col("original").isNotNull()).alias("is_free"),
            )
            .filter("is_free")
            .drop("is_free")
        )
        settled.append(granted)
        taken = taken.union(granted.select(*_SURROGATE_KEY))
        pending = materialize(
            pending.join(granted, _ENTITY_KEY, "left_anti").withColumn(
                "attempt", col("attempt") + 1
            )
        )
    raise ValueError(
        f"Some entities have found no free surrogate in {MAX_ATTEMPTS} attempts."
    )


def replace_entities(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Each row's `doc_id`, its `text` with surrogates, and the `n_entities` and `entity_kinds` that were replaced.

    Pass a secret `key` for an entity to keep its surrogate from one corpus to the next, barring collisions. The key
    shows in query plans. Without one, it is a digest of the affected texts, which only a holder of them can repeat.
    """
    mentions = materialize(find_mentions(docs))
    surrogates = assign_surrogates(
        mentions, _compute_corpus_key(mentions) if key is None else key
    )
    is_real = col("surrogate").isNotNull()
    rendered = _dispatch_by_kind(
        lambda kind: kind.render(col("mention"), col("surrogate"))
    )
    edit = struct(
        "position",
        when(is_real, rendered).otherwise(col("mention")).alias("replacement"),
        when(is_real, col("kind")).alias("kind"),
        when(col("kind") == NAME_KIND.name, col("mention")).alias("name"),
    )
    edits = (
        mentions.join(broadcast_if_small(surrogates), _ENTITY_KEY, "left")
        .select(*DOCUMENT_KEY, edit.alias("edit"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("edit")).alias("edits"))
    )

    text = col("row.text")
    names = array_distinct(array_compact("edits.name"))
    edited = interleave(
        split(text, _build_mention_pattern(names)), col("edits.replacement")
    )
    kinds = coalesce(array_compact("edits.kind"), array())
    return join_document_results(docs, edits).select(
        "doc_id",
        when(col("edits").isNull(), text).otherwise(edited).alias("text"),
        array_size(kinds).cast("bigint").alias("n_entities"),
        kinds.alias("entity_kinds"),
    )


def _people_by_document(docs: DataFrame) -> DataFrame:
    """The `people` that a document introduces, and the `pairs` of names in it of people that any document does."""
    texts = docs.select(*document_key(), "text")
    introduced = materialize(
        texts.select(*DOCUMENT_KEY, explode(find_people(col("text"))).alias("person"))
    )
    known = materialize(
        introduced.select(explode(name_pairs(col("person"))).alias("pair")).distinct()
    )
    candidates = texts.select(
        *DOCUMENT_KEY, explode(capitalised_pairs(col("text"))).alias("pair")
    )
    recognised = candidates.join(broadcast_if_small(known), "pair", "left_semi")
    by_document = introduced.unionByName(recognised, allowMissingColumns=True).groupBy(
        *DOCUMENT_KEY
    )
    return by_document.agg(
        collect_set("person").alias("people"), collect_set("pair").alias("pairs")
    )


def _most_common_gender() -> Column:
    votes = (
        struct(count_if(col("gender") == each).alias("n"), lit(each).alias("gender"))
        for each in GENDERS
    )
    return when(count("gender") > 0, greatest(*votes)["gender"])


def _build_mention_pattern(words: Column) -> Column:
    """One expression for all mentions in a text: the fixed kinds, and the `words` that are names in it."""
    fixed = "|".join(f"(?=[{kind.first}])(?:{kind.pattern})" for kind in ENTITY_KINDS)
    # In falling order, a double name comes before its first half. The last choice never matches.
    names = array_join(array_append(sort_array(words, asc=False), "(?!)"), "|")
    return concat(
        lit(rf"(?<![\p{{L}}\p{{N}}])(?:{fixed}|(?={NAME_KIND.first})(?:"),
        names,
        lit(r"))(?![\p{L}\p{N}])"),
    )


def _dispatch_by_kind(
    value: Callable[[EntityKind], Column], kinds: Sequence[EntityKind] = _ALL_KINDS
) -> Column:
    return coalesce(
        *(when(col("kind") == kind.name, value(kind)) for kind in kinds),
        lit(None).cast("string"),
    )


def _get_present_kinds(entities: DataFrame) -> list[EntityKind]:
    present = entities.agg(collect_set("kind")).first()[0]
    return [kind for kind in _ALL_KINDS if kind.name in present]


def _compute_corpus_key(mentions: DataFrame) -> str:
    halves = (
        F.sum(xxhash64(lit(half), "text_hash", "mention").cast("decimal(38, 0)"))
        for half in range(2)
    )
    return "/".join(map(str, mentions.agg(*halves).first()))
