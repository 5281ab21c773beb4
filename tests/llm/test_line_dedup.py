from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from hourbook.llm.line_dedup import LineDedup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_row_values,
    documents,
    sort_distinct_documents,
    get_physical_plan,
    prose,
)


def brute_force_line_dedup(rows: list[tuple], dedup: LineDedup) -> Counter:
    docs_by_line = defaultdict(set)
    first_occurrence = {}
    for document in sort_distinct_documents(rows):
        for position, line in enumerate(document[1].split("\n")):
            docs_by_line[line.encode().strip().lower()].add(document)
            first_occurrence.setdefault(
                line.encode().strip().lower(), (document, position)
            )

    def should_keep_line(document: tuple, position: int, line: str) -> bool:
        key = line.encode().strip().lower()
        is_common = (
            len(key.decode()) >= dedup.min_chars
            and len(docs_by_line[key]) >= dedup.min_documents
        )
        return (
            not is_common
            or dedup.keep_first
            and first_occurrence[key] == (document, position)
        )

    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if should_keep_line((doc_id, text or ""), position, line)
        ]
        result[
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return result


@pytest.mark.parametrize(
    "dedup",
    [LineDedup(10, keep_first=False), LineDedup(2, keep_first=True, min_chars=3)],
)
def test_line_dedup_matches_brute_force(spark, many_slices, dedup):
    rng = random.Random(1)
    line_pool = [
        "Menu",
        " MENU\r",
        "\x0bmenu\t",
        "Été",
        "été",
        "ÉtÉ A",
        "ÉTÉ a",
        "",
        "  ",
        "x",
        "menu ",
    ]
    line_pool += [prose(seed, 3) for seed in range(70)]
    rows = [
        (i, "\n".join(["Footer", *rng.choices(line_pool, k=5), prose(i + 99, 4)]))
        for i in range(150)
    ]
    long_doc_lines = [
        rng.choice(line_pool) if position % 190 in (63, 64) else str(position)
        for position in range(20_000)
    ]
    rows += [
        (200, "\n".join(long_doc_lines)),
        (201, "again\n" * 30),
        (3, "Footer\nother text, same id"),
        (None, "footer\nx"),
    ]
    rows += [(202, "delivered often")] * 12 + list(enumerate(EDGE_CASE_TEXTS, 300))

    deduped_df = dedup.apply(documents(spark, rows))
    assert count_row_values(
        deduped_df.filter("kept = 'extra'"), "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(rows, dedup)


def test_keep_bitmaps_are_sparse_and_use_range_partitioning(spark):
    lines = [
        "shared" if position in (129, 191) else str(position) for position in range(300)
    ]
    bitmaps_df = LineDedup().keep_bitmaps(
        documents(spark, [(1, "shared"), (2, "\n".join(lines))])
    )
    assert "rangepartitioning(line_hash" in get_physical_plan(
        bitmaps_df
    ) and "Python" not in get_physical_plan(bitmaps_df)
    assert [(row.doc_id, row.keep_bitmap) for row in bitmaps_df.collect()] == [
        (2, [(2, 2**63 - 1 - 2)])
    ]


def test_empty_input_returns_no_rows(spark):
    assert LineDedup().apply(documents(spark, [])).count() == 0
