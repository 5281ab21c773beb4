"""Detect each file's licence from its own notices, falling back to the nearest licence file up the directory tree.

A notice is a line, paragraph or comment block anywhere in a file that is similar to a template, or the full text of a
file named like LICENSE or COPYING. Notices and templates are sparse TF-IDF vectors of unigrams and bigrams, and their
cosine similarity is computed by joining on the term. IDF comes from the templates alone, so terms that distinguish
licences get the highest weight and a file's match is independent of the rest of the corpus. Each directory is then
matched to its nearest licensed ancestor with an equi-join on paths.

Surrounding text lowers the similarity of a licence grant, so individual sentences and verbatim template matches are
also scored. A bare licence name is not a verbatim match, because files can mention licences that do not apply to them.

A passage is pruned only if the template terms prove that it cannot reach the minimum similarity. Outside licence files,
numbers and single words do not count as passages unless they equal a whole template. This avoids false positives such
as "version 1.1" or the German word "mit".

Licence files often append the licences of bundled code. Each text is therefore split into sections at copyright lines
and horizontal rules, each section gets its best match, and the first high-confidence match is the file's own licence.

Edge cases: null text has no notices. A null path is placed at the repository root, and a null repo is treated as a
regular repository. A licence file that matches no template is `UNKNOWN`, which is also inherited. Ties are broken by
licence and then path, in ascending order. Every input row gets its own result, and empty input gives empty output.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from math import e, log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    lit,
    ln,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from hourbook.llm.batches import make_arrow_udf
from hourbook.llm.license_templates import ALL_RIGHTS_RESERVED, builtin_templates
from hourbook.scale.bounds import broadcast_if_small, get_shuffle_partitions
from hourbook.scale.checkpoints import materialize
from hourbook.scale.joins import join_null_safe

UNKNOWN = "NOASSERTION"
MIN_SIMILARITY = 0.6
# A high-confidence ("clear") match needs this similarity and must close this fraction of the gap between the
# runner-up licence and a perfect match.
CLEAR_SIMILARITY, CLEAR_LEAD = 0.8, 0.25

_LICENSE_FILE = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:-[^/]*|\.(?:md|rst|txt|lesser))?$"
)
_COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%)[^\n]*+\n?)++"
_SECTION_START = (
    r"\n(?=[^\p{L}\p{N}\n]*+Copyright:? (?:\([cC]\)|©|\d{4})| *+[-=_]{4,}+\r?\n)"
)
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
# The period in "v. 2.0" is not a sentence boundary.
_SENTENCE_END = rf"[.!?](?<!\b[vV]\.)\s|{_PARAGRAPH_END}"
_PHRASE = r"\p{L}(?:\p{L}\d|\P{L}++\p{L})"
_TERM = r"\p{L}+|\d+(?:\.\d+)?"

_SECTION_KEY = ["notices_hash", "section"]
_NOTICE_KEY = [*_SECTION_KEY, "notice_no"]
_FOLDER_KEY = ["repo", "folder"]


class _CandidateFilter(NamedTuple):
    """Necessary conditions for a passage to reach a cosine similarity of `floor` with any template.

    `shares` maps each `vocabulary` term to the templates that contain it and its fraction of their squared norms.
    """

    floor: float
    cues: list[str]
    vocabulary: list[str]
    shares: dict[str, np.ndarray]

    def known_terms(self, text: Column) -> Column:
        """Return the distinct terms of `text` that are in the `vocabulary`."""
        return array_distinct(
            F.filter(
                _evaluate_once(_normalize_words(text), _unigrams_and_bigrams),
                lambda term: term.isin(self.vocabulary),
            )
        )

    def covers_template(self, known_terms: Column) -> Column:
        """Check whether the terms cover `floor` of any template's norm. If a text fails, so do all of its passages."""
        shares, min_coverage = self.shares, self.floor**2

        def has_min_coverage(terms: list[str] | None) -> bool:
            if not terms:
                return False
            template_ids, term_shares = np.concatenate(
                [shares[term] for term in terms]
            ).T
            return bool(
                np.bincount(template_ids.astype(int), term_shares).max() >= min_coverage
            )

        return make_arrow_udf(has_min_coverage, "boolean")(known_terms)

    def has_cue(self, terms: Column) -> Column:
        """Check whether any term is in `cues`. A template's other terms cover less than `floor` of its norm."""
        return exists(terms, lambda term: term.isin(self.cues))

    def admits(self, terms: Column) -> Column:
        """Check that the passage has a cue term and that `vocabulary` terms can cover `floor` of its norm.

        An out-of-vocabulary (OOV) term has a weight of at least the maximum IDF. A known term has a lower IDF, and
        (1 + ln n)^2 <= 4n / e.
        """

        def has_enough_known_terms(oov_terms: Column) -> Column:
            known_bound = (array_size(terms) - array_size(oov_terms)) * (4 / e)
            return known_bound >= self.floor**2 * (
                known_bound + array_size(array_distinct(oov_terms))
            )

        oov_terms = F.filter(terms, lambda term: ~term.isin(self.vocabulary))
        return self.has_cue(terms) & _evaluate_once(oov_terms, has_enough_known_terms)


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect each file's `license`, or null if none is found. `files` needs `doc_id`, `repo`, `path` and `text`.

    `similarity` is the match's cosine similarity, `license_path` is the file it was found in, and `is_inherited` is
    true if that is a different file. `bundled_licenses` lists the other high-confidence licence grants in that file.
    `templates`, if given, needs `license` and `text` columns and replaces the built-in templates.
    """
    if templates is None:
        templates = files.sparkSession.createDataFrame(
            builtin_templates(), "license string, text string"
        )
    # The template table is small and does not grow with the corpus, so use one partition to avoid a shuffle.
    unique_templates = (
        templates.select("license", "text").coalesce(1).dropna().distinct()
    )
    unique_templates = unique_templates.select(
        "license",
        xxhash64("text").alias("template"),
        _normalize_words(col("text")).alias("words"),
    )
    templates = materialize(unique_templates).coalesce(1)
    template_texts = [
        " ".join(words) for (words,) in templates.select("words").collect()
    ]
    max_idf = 1 + log(1 + len(template_texts))
    index = _build_template_index(templates, max_idf)
    candidate_filter = _build_candidate_filter(index, min_similarity)

    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    path_parts = F.filter(
        split(coalesce("path", lit("")), "/"), lambda part: ~part.isin("", ".")
    )
    # The explode keeps nested array functions out of the Python UDF's argument, where Spark fails to evaluate them.
    files = files.withColumn(
        "known_terms", explode_outer(array(candidate_filter.known_terms(col("text"))))
    )
    scanned = materialize(
        files.select(
            "doc_id",
            "repo",
            "path",
            F.slice(path_parts, 1, greatest(array_size(path_parts) - 1, lit(0))).alias(
                "folder"
            ),
            is_license_file.alias("is_license_file"),
            _extract_notices(
                col("text"),
                col("known_terms"),
                is_license_file,
                candidate_filter,
                template_texts,
            ).alias("notices"),
        ).withColumn("notices_hash", sha2(to_json("notices"), 256))
    )

    notice_matches = _closest_templates(scanned, index, max_idf, min_similarity)
    matches = broadcast_if_small(materialize(_best_matches(notice_matches)))
    fallback_license = when(col("is_license_file"), lit(UNKNOWN))
    file_licenses = scanned.drop("notices").join(matches, "notices_hash", "left")
    file_licenses = file_licenses.withColumn(
        "license", coalesce("license", fallback_license)
    )
    license_info = struct("license", "similarity", "path", "bundled")
    file_licenses = file_licenses.withColumn(
        "own", when(col("license").isNotNull(), license_info)
    )

    inherited_licenses = broadcast_if_small(
        materialize(_nearest_license_files(file_licenses))
    )
    resolved = coalesce("own", "inherited")
    return join_null_safe(
        file_licenses, inherited_licenses, _FOLDER_KEY, "left"
    ).select(
        "doc_id",
        "repo",
        "path",
        resolved["license"].alias("license"),
        resolved["similarity"].alias("similarity"),
        resolved["path"].alias("license_path"),
        (col("own").isNull() & col("inherited").isNotNull()).alias("is_inherited"),
        coalesce(resolved["bundled"], array()).alias("bundled_licenses"),
    )


def _extract_notices(
    text: Column,
    known_terms: Column,
    is_license_file: Column,
    candidate_filter: _CandidateFilter,
    template_texts: list[str],
) -> Column:
    """Return the distinct, normalized candidate passages in each section, or null if the text cannot match."""
    template_pattern = _build_template_pattern(template_texts)

    def split_passages(section: Column) -> Column:
        return concat(
            split(section, r"\n|(?i)(?=all rights reserved)(?<!\p{L})"),
            split(section, _SENTENCE_END),
            split(section, _PARAGRAPH_END),
            regexp_extract_all(
                array_join(_normalize_words(section), " "), lit(template_pattern), 0
            ),
            regexp_extract_all(section, lit(_COMMENT_BLOCK), 0),
            array(when(is_license_file, section)),
        )

    def is_passage(fragment: Column) -> Column:
        return (
            is_license_file
            | fragment.rlike(_PHRASE)
            | array_join(_normalize_words(fragment), " ").isin(template_texts)
        )

    def select_candidates(fragments: Column) -> Column:
        tokenized = transform(
            F.filter(array_distinct(array_compact(fragments)), is_passage),
            _normalize_words,
        )
        candidates = F.filter(
            tokenized,
            lambda words: _evaluate_once(
                _unigrams_and_bigrams(words), candidate_filter.admits
            ),
        )
        return array_distinct(
            transform(candidates, lambda words: array_join(words, " "))
        )

    full_text = array(when(is_license_file, text))
    sections = array_append(
        transform(split(text, _SECTION_START), split_passages), full_text
    )
    return when(
        is_license_file | candidate_filter.covers_template(known_terms),
        transform(sections, select_candidates),
    )


def _build_template_pattern(template_texts: list[str]) -> str:
    """Build a regex that matches templates verbatim in normalized text, longest first.

    Excludes bare licence names: templates that appear inside another template and contain none themselves.
    """
    padded = {f" {template} " for template in template_texts if template}
    suffixes_by_word = defaultdict(list)
    for template in sorted(padded, reverse=True):
        others = padded - {template}
        if any(other in template for other in others) or not any(
            template in other for other in others
        ):
            first_word, space, suffix = template.strip().partition(" ")
            suffixes_by_word[re.escape(first_word)].append(re.escape(space + suffix))
    alternatives = "|".join(
        f"{first_word}(?:{'|'.join(suffixes)})"
        for first_word, suffixes in suffixes_by_word.items()
    )
    return f"(?<![^ ])(?:{alternatives})(?![^ ])"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark does no subexpression elimination in array functions."""
    return transform(array(value), lambda x: func(x))[0]


def _normalize_words(text: Column) -> Column:
    """Tokenize text into normalized words and numbers, so "Version 2.0", "version 2" and "v2" are equivalent."""
    normalized = regexp_replace(
        replace(lower(text), lit("licence"), lit("license")), r"\.0\b(?<=\d\.0)", ""
    )
    return regexp_extract_all(
        regexp_replace(normalized, r"v(?<!\p{L}v)\.? ?(?=\d)", "version "),
        lit(_TERM),
        0,
    )


def _unigrams_and_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, array_size(words))
    bigrams = transform(
        next_words, lambda next_word, i: concat(words[i], lit(" "), next_word)
    )
    return concat(words, bigrams)


def _term_frequencies(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each `term` in each row's `words`."""
    terms = texts.select(
        *keys, explode(_unigrams_and_bigrams(col("words"))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + ln(count("*"))).alias("tf"))


def _build_template_index(templates: DataFrame, rarest: float) -> DataFrame:
    """Build an inverted index of each template `term`, its `idf` and `postings`. `rarest` is an unseen term's IDF."""
    weighted = (
        _term_frequencies(templates, ["license", "template"])
        .withColumn("idf", rarest - ln(1 + count("*").over(Window.partitionBy("term"))))
        .withColumn("weight", col("tf") * col("idf"))
        .withColumn(
            "norm",
            sqrt(
                F.sum(col("weight") ** 2).over(
                    Window.partitionBy("license", "template")
                )
            ),
        )
    )
    postings = collect_list(struct("license", "template", "norm", "weight")).alias(
        "postings"
    )
    return materialize(weighted.groupBy("term", "idf").agg(postings))


def _build_candidate_filter(
    index: DataFrame, min_similarity: float
) -> _CandidateFilter:
    """Build the filter by selecting cue terms from each template until its remaining terms cannot produce a match.

    Longer terms are preferred as cues because they are rare in unrelated text.
    """
    # Similarities are rounded to six decimal places before they are compared.
    threshold = max(min_similarity - 1e-6, 0)
    shares_by_template = defaultdict(dict)
    for posting in index.select("term", inline("postings")).collect():
        shares_by_template[posting.license, posting.template][posting.term] = (
            posting.weight / posting.norm
        ) ** 2
    cues, shares_by_term = set(), defaultdict(list)
    for template_id, term_shares in enumerate(shares_by_template.values()):
        cumulative_share = 0
        for term in sorted(term_shares, key=lambda term: (len(term), term)):
            shares_by_term[term].append((template_id, term_shares[term]))
            cumulative_share += term_shares[term]
            if cumulative_share >= threshold**2:
                cues.add(term)
    return _CandidateFilter(
        threshold,
        sorted(cues),
        sorted(shares_by_term),
        {term: np.array(shares) for term, shares in shares_by_term.items()},
    )


def _closest_templates(
    scanned: DataFrame, index: DataFrame, rarest: float, min_similarity: float
) -> DataFrame:
    """Return `license`, `similarity`, `length` and `is_clear` for each distinct notice's most similar template."""
    notice_sets = (
        scanned.select("notices_hash", "notices")
        .dropna()
        .dropDuplicates(["notices_hash"])
    )
    sections = notice_sets.select(
        "notices_hash", posexplode("notices").alias("section", "notices")
    )
    notices = sections.select(
        *_SECTION_KEY, posexplode("notices").alias("notice_no", "text")
    )
    # Exploding notices into terms multiplies their size, so prevent AQE from coalescing partitions by input bytes.
    notices = notices.repartition(
        get_shuffle_partitions(scanned.sparkSession), *_NOTICE_KEY
    )
    weighted = (
        _term_frequencies(notices.withColumn("words", split("text", " ")), _NOTICE_KEY)
        .join(broadcast_if_small(index), "term", "left")
        .withColumn("own_weight", col("tf") * coalesce("idf", lit(rarest)))
        .withColumn(
            "own_norm",
            sqrt(F.sum(col("own_weight") ** 2).over(Window.partitionBy(*_NOTICE_KEY))),
        )
    )
    similarities = (
        weighted.select(*_NOTICE_KEY, "own_weight", "own_norm", inline("postings"))
        .groupBy(
            *_NOTICE_KEY, "license", "template", F.round("norm", 6).alias("length")
        )
        .agg(
            expr("round(sum(own_weight * weight / own_norm / norm), 6)").alias(
                "similarity"
            )
        )
        .filter(col("similarity") >= min_similarity)
    )
    ranking = sort_array(
        collect_list(struct(-col("similarity"), "license", "similarity", "length"))
    )
    ranked = (
        similarities.groupBy(*_NOTICE_KEY)
        .agg(ranking.alias("ranking"))
        .withColumn("match", col("ranking")[0])
    )
    runner_up_score = get(
        F.filter("ranking", lambda other: other["license"] != col("match.license")), 0
    )["similarity"]
    confidence_threshold = greatest(
        lit(CLEAR_SIMILARITY), runner_up_score + CLEAR_LEAD * (1 - runner_up_score)
    )
    return ranked.select(
        *_SECTION_KEY,
        "match.*",
        (col("match.similarity") >= confidence_threshold).alias("is_clear"),
    )


def _best_matches(notice_matches: DataFrame) -> DataFrame:
    """Select the `license`, its `similarity` and the `bundled` licences for each distinct set of matched notices.

    A licence grant takes precedence over "all rights reserved". Within a section, matches are ranked by squared
    similarity times template norm. The same ranking applies across sections if none has a high-confidence match.
    """
    is_grant = col("license") != ALL_RIGHTS_RESERVED
    candidates = notice_matches.groupBy(*_SECTION_KEY, "license").agg(
        F.max(col("similarity") ** 2 * col("length")).alias("evidence"),
        F.max("similarity").alias("similarity"),
        bool_or(col("is_clear") & is_grant).alias("is_clear"),
    )
    evidence_order = [
        ~is_grant,
        -col("evidence"),
        "license",
        "similarity",
        "evidence",
        "is_clear",
    ]
    section_matches = candidates.groupBy(*_SECTION_KEY).agg(
        F.min(struct(*evidence_order)).alias("match")
    )

    is_clear = col("is_clear")
    primary_match = F.min(
        struct(~is_clear, when(is_clear, col("section")), *evidence_order)
    ).alias("match")
    confident_licenses = sort_array(collect_set(when(is_clear, col("license")))).alias(
        "clear"
    )
    file_matches = (
        section_matches.select(*_SECTION_KEY, "match.*")
        .groupBy("notices_hash")
        .agg(primary_match, confident_licenses)
    )
    bundled = array_remove("clear", col("match.license")).alias("bundled")
    return file_matches.select(
        "notices_hash", "match.license", "match.similarity", bundled
    )


def _nearest_license_files(files: DataFrame) -> DataFrame:
    """Resolve each folder's `inherited` licence from the nearest licence file in that folder or its ancestors."""
    priority = struct(col("license") == UNKNOWN, "license", "path", "similarity")
    license_files_by_folder = files.filter("is_license_file").groupBy(
        "repo", col("folder").alias("ancestor")
    )
    folder_licenses = license_files_by_folder.agg(
        min_by("own", priority).alias("grant")
    )
    ancestors = expr(
        "transform(sequence(0, size(folder)), depth -> slice(folder, 1, depth))"
    )
    folder_ancestors = (
        files.select(*_FOLDER_KEY).distinct().withColumn("ancestor", explode(ancestors))
    )
    licensed_ancestors = join_null_safe(
        folder_ancestors, folder_licenses, ["repo", "ancestor"]
    )
    return licensed_ancestors.groupBy(*_FOLDER_KEY).agg(
        max_by("grant", array_size("ancestor")).alias("inherited")
    )
