from __future__ import annotations

import re
import textwrap
from collections import Counter
from math import hypot, log

import pytest

from hourbook.llm import licenses
from hourbook.llm.license_templates import ALL_RIGHTS_RESERVED, builtin_templates
from hourbook.llm.licenses import UNKNOWN, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_row_values,
    prose,
    with_conflicting_columns,
)

FILE_SCHEMA = "doc_id bigint, repo string, path string, text string"


def notice(license_id: str, comment_prefix: str = "") -> str:
    """Build a license notice with a synthetic copyright line, rewrapped as a comment."""
    text = next(text for key, text in builtin_templates() if key == license_id)
    lines = [
        "Copyright 2020 Example Ltd. All rights reserved.",
        "",
        *textwrap.wrap(" ".join(text.split()), 60),
    ]
    return "".join(f"{comment_prefix}{line}\n" for line in lines)


def test_files_use_own_notice_or_inherit_nearest_license_file(spark):
    code = prose(1, 300)
    cases = [
        ("a", "LICENSE", notice("MIT"), "MIT", "LICENSE"),
        ("a", "src/deep/er/main.py", code, "MIT", "LICENSE"),
        ("a", "src/license.py", "check_license(key)", "MIT", "LICENSE"),
        (
            "a",
            "src/own.py",
            notice("Apache-2.0", "# ") + code,
            "Apache-2.0",
            "src/own.py",
        ),
        ("a", "vendor/COPYING.txt", notice("GPL-2.0"), "GPL-2.0", "vendor/COPYING.txt"),
        ("a", "./vendor//lib/x.c", code, "GPL-2.0", "vendor/COPYING.txt"),
        ("a", "vendors/x.c", code, "MIT", "LICENSE"),
        ("a", "vendor/odd/LICENCE", "Ask us first.", UNKNOWN, "vendor/odd/LICENCE"),
        ("a", "vendor/odd/y.c", code, UNKNOWN, "vendor/odd/LICENCE"),
        ("b", "src/main.py", code, None, None),
        (
            "b",
            "two.c",
            code + "\n" + notice("BSD-2-Clause", " * ") + code,
            "BSD-2-Clause",
            "two.c",
        ),
        (
            "b",
            "three.c",
            notice("BSD-3-Clause", "// ") + code,
            "BSD-3-Clause",
            "three.c",
        ),
        ("b", "lesser.c", notice("LGPL-2.1", "// "), "LGPL-2.1", "lesser.c"),
        (
            "b",
            "tag.rs",
            f"// SPDX-License-Identifier: MPL-2.0\n{code}",
            "MPL-2.0",
            "tag.rs",
        ),
        (
            "b",
            "long.txt",
            f"{prose(2, 100_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "long.txt",
        ),
        (
            "b",
            "closed.txt",
            f"(c) Example Ltd. All rights reserved.\n{code}",
            ALL_RIGHTS_RESERVED,
            "closed.txt",
        ),
        (None, "LICENSE-MIT", notice("MIT"), "MIT", "LICENSE-MIT"),
        (None, "LICENSE-ISC", notice("ISC"), "ISC", "LICENSE-ISC"),
        *((None, None, text, "ISC", "LICENSE-ISC") for text in EDGE_CASE_TEXTS),
    ]
    cases += cases[:2]
    files_df = with_conflicting_columns(
        spark.createDataFrame([(None, *case[:3]) for case in cases], FILE_SCHEMA)
    )
    expected = Counter(
        (repo, path, key, source, source not in (path, None))
        for repo, path, _, key, source in cases
    )
    assert (
        count_row_values(
            scan_licenses(files_df),
            "repo",
            "path",
            "license",
            "license_path",
            "is_inherited",
        )
        == expected
    )


def test_first_confident_match_is_primary_license_and_others_are_bundled(spark):
    bundle = "\n----\n".join(
        [notice("ISC"), prose(3, 2_000), notice("BSD-3-Clause"), notice("GPL-3.0")]
    )
    rows = [
        (1, "a", "LICENSE", bundle),
        (2, "a", "src/main.py", None),
        (3, "b", "LICENSE", "BSD License\n\n" + notice("BSD-3-Clause") + notice("MIT")),
        (4, "c", "COPYING", notice("LGPL-2.0")),
        (5, "d", "main.py", None),
        (6, "e", "COPYING", "GNU GENERAL PUBLIC LICENSE\n\n" + notice("GPL-3.0")),
    ]
    scanned_rows = scan_licenses(spark.createDataFrame(rows, FILE_SCHEMA)).collect()
    actual = {row.doc_id: (row.license, row.bundled_licenses) for row in scanned_rows}
    assert actual[1] == actual[2] == ("ISC", ["BSD-3-Clause", "GPL-3.0"])
    assert [actual[3], actual[4], actual[5]] == [
        ("BSD-3-Clause", ["MIT"]),
        ("LGPL-2.0", []),
        (None, []),
    ]
    assert actual[6] == ("GPL-3.0", [])


def test_every_template_is_detected_as_notice_and_as_license_file(spark):
    cases = [("a", "LICENSE", notice("MIT"), "MIT")]
    for i, (key, text) in enumerate(builtin_templates()):
        cases += [
            ("a", f"{i}.txt", f"{prose(4, 50)}\n\n{text}\n\n{prose(5, 50)}", key),
            ("a", f"{i}/LICENSE", text, key),
            ("a", f"{i}/main.py", None, key),
        ]
    scanned_df = scan_licenses(
        spark.createDataFrame([(None, *case[:3]) for case in cases], FILE_SCHEMA)
    )
    assert count_row_values(scanned_df, "path", "license") == Counter(
        (path, key) for _, path, _, key in cases
    )


def test_detects_license_grant_in_surrounding_text(spark):
    # These headers are synthetic test data.
    headers = {
        "Copyright (c) 2020 Example Corp. Licensed under the MIT License.": "MIT",
        "Licensed under the MIT license. See LICENSE file in the project root for full license information.": "MIT",
        "Licensed under the Apache License, Version 2.0. See License.txt in the project root for license"
        " information.": "Apache-2.0",
        "Widgets by Example Corp, released under the\n# MIT licence as the file in the project root explains": "MIT",
        "Drawn by the staff of Example Corp in 2020. CC BY-NC 4.0. Ask us for prints.": "CC-BY-NC-4.0",
        "Widgets by Example Corp. Mozilla Public License v. 2.0. Ask us for support.": "MPL-2.0",
        "The painter took some artistic license with the colour of the harbour.": None,
        "Our lawyers are still comparing the MIT License with several others.": None,
    }
    rows = [
        (i, "a", f"{i}.py", f"# {header}\n{prose(7, 50)}")
        for i, header in enumerate(headers)
    ]
    scanned_df = scan_licenses(spark.createDataFrame(rows, FILE_SCHEMA))
    assert count_row_values(scanned_df, "doc_id", "license") == Counter(
        enumerate(headers.values())
    )


def test_custom_templates_match_without_license_keywords(spark):
    templates = [("Tea", "Buy me a tea"), ("Beer", "Beerware"), ("MIT", "MIT")]
    rows = [
        (i, "a", key, f"{prose(6, 50)}\n{text}")
        for i, (key, text) in enumerate(templates)
    ]
    templates_df = spark.createDataFrame(templates, "license string, text string")
    scanned_df = scan_licenses(
        spark.createDataFrame(rows, FILE_SCHEMA), templates_df, min_similarity=1
    )
    assert count_row_values(scanned_df, "path", "license") == Counter(
        (key, key) for key, _ in templates
    )


def test_single_word_license_name_matches_only_in_license_file(spark):
    cases = [
        ("a", "brief.txt", "Wir kommen morgen\nmit.", None),
        ("a", "main.py", '__version__ = "1.1.0"\n(0, 1)', None),
        ("a", "photo.txt", "CC0 1.0", "CC0-1.0"),
        ("b", "LICENSE", "MIT", "MIT"),
    ]
    scanned_df = scan_licenses(
        spark.createDataFrame([(None, *case[:3]) for case in cases], FILE_SCHEMA)
    )
    assert count_row_values(scanned_df, "path", "license") == Counter(
        (path, key) for _, path, _, key in cases
    )


def test_similarity_is_the_cosine_of_tfidf_vectors(spark):
    templates = {
        "Tea": "license to drink tea and more tea",
        "Cake": "license to eat cake",
        "Nap": "no license to nap",
    }
    text = "A license to drink green tea"

    def count_terms(passage: str) -> Counter:
        words = re.findall("[a-z]+", passage.lower())
        return Counter([*words, *zip(words, words[1:])])

    def compute_tfidf(passage: str) -> dict:
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + log(n)) * (1 + log(4 / (1 + doc_freq[term])))
            for term, n in count_terms(passage).items()
        }
        return {
            term: weight / hypot(*weights.values()) for term, weight in weights.items()
        }

    templates_df = spark.createDataFrame(
        list(templates.items()), "license string, text string"
    )
    files_df = spark.createDataFrame([(1, "a", "x", text)], FILE_SCHEMA)
    actual = scan_licenses(files_df, templates_df, min_similarity=0.1).first()
    cosine = sum(
        weight * compute_tfidf(templates["Tea"]).get(term, 0)
        for term, weight in compute_tfidf(text).items()
    )
    assert (actual.license, actual.similarity) == (
        "Tea",
        pytest.approx(cosine, abs=1e-6),
    )


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(spark.createDataFrame([], FILE_SCHEMA)).count() == 0


def test_text_without_template_coverage_is_not_split_into_passages(spark, monkeypatch):
    captured_dfs = []
    original = licenses._closest_templates
    monkeypatch.setattr(
        licenses,
        "_closest_templates",
        lambda *args: captured_dfs.append(args[0]) or original(*args),
    )
    texts = [
        "The software is distributed in the morning.",
        "Licensed under the MIT License.",
    ]
    scan_licenses(
        spark.createDataFrame(
            [(i, "a", "notes.txt", text) for i, text in enumerate(texts)], FILE_SCHEMA
        )
    )
    assert [
        row.doc_id for row in captured_dfs[0].dropna(subset="notices").collect()
    ] == [1]
