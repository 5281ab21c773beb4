from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from hourbook.llm.html_extraction import (
    find_max_subarray,
    extract_text,
    learn_weights,
    main_text,
    label_pages_from_markup,
)
from tests.llm.support import count_row_values, prose, with_conflicting_columns

# Four layouts of the same page: semantic tags, descriptive class names, opaque class names and a table.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><div>{notice}</div><main><article>{top}"
    '<div class="ad">{advert}</div>{rest}</article><section id="comments"><article><p>{comment}</p></article></section>'
    "</main><aside><p>{advert}</p></aside><form><label>Mail</label><button>Go</button></form><footer>{notice}</footer>",
    "named": '<div id="topMenu">{menu}</div><div class="cookie-bar"><p>{notice}</p></div><div class="page has-sidebar">'
    '<div class="post">{top}<div class="advert"><p>{advert}</p></div>{rest}</div><div class="comment"><p>{comment}'
    '</p></div></div><div class="footer">{notice}</div>',
    "obscure": '<div class="k1">{menu}</div><div class="k2"><p>{notice}</p></div><div class="k3">{top}{rest}</div>'
    '<div class="k4"><p>{comment}</p></div>',
    "table": "<table><tr><td>{menu}<td>{top}{rest}<td>{menu}</table>",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a synthetic HTML page and its expected main text."""
    rng = random.Random(seed)
    title, *paragraphs = (
        prose(rng.random(), n_words) for n_words in (4, 40, rng.randint(1, 60), 30, 2)
    )
    first, second, *others = paragraphs[0].split()
    body = LAYOUTS[layout].format(
        menu="<ul>"
        + "".join(
            f'<li><a href="/{word}">{word}</a>' for word in prose(seed, 7).split()
        )
        + "</ul>",
        top=f"<h1>{title}</h1>\n<p><b>{first}</b>\n <a href='?a>b'>{second}</a> {' '.join(others)}</p>",
        rest="".join(f"<p>{paragraph}" for paragraph in paragraphs[1:]),
        **{
            name: prose(rng.random(), n_words)
            for name, n_words in (("notice", 25), ("advert", 15), ("comment", 200))
        },
    )
    head = '<head><title>Site</title><style>p{margin:0}</style><script>var end="</p>"</script></head>'
    return (
        f"<!DOCTYPE html><html>{head}<body><!-- <p>x -->{body}</body></html>",
        "\n\n".join([title, *paragraphs]),
    )


def test_weights_learned_from_semantic_markup_generalize_to_other_layouts(spark):
    train_df = spark.createDataFrame(
        [make_page("semantic", seed) for seed in range(60)] * 2,
        "html string, main_text string",
    )
    labelled_df = label_pages_from_markup(train_df.select("html"), max_pages=40)
    assert labelled_df.count() == 40 and labelled_df.exceptAll(train_df).count() == 0

    cases = [
        make_page(layout, seed)
        for layout in ("semantic", "named", "table")
        for seed in range(100, 120)
    ]
    long_text = prose(1, 200_000)
    cases += [
        (None, ""),
        ("", ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 20_000 + long_text, long_text),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(
            [(html, "stale") for html, _ in cases], "html string, text string"
        )
    )
    assert count_row_values(
        extract_text(pages, learn_weights(labelled_df)), "html", "text"
    ) == Counter(cases)


def test_weights_learned_from_annotated_pages_handle_opaque_class_names(spark):
    train_df = spark.createDataFrame(
        [make_page("obscure", seed) for seed in range(300)],
        "html string, main_text string",
    )
    weights = learn_weights(train_df)
    held_out = [make_page("obscure", seed) for seed in range(300, 330)]
    assert all(main_text(html, weights) == text for html, text in held_out)
    assert not any(main_text(html, {}) == text for html, text in held_out)


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<P>Fish &amp; chips&nbsp;&#8364;5 &lt;b&gt; caf&eacute;</P>",
            "Fish & chips €5 <b> café",
        ),
        (
            "<p>un<i>broken</i>  line<br>next<br><br>new block 1 < 2",
            "unbroken line next\n\nnew block 1 < 2",
        ),
        ('<p>cut off here</p><p class="a', "cut off here"),
        ("<p>stray end</div>tags</p><script>never closed <p>code", "stray end tags"),
        (
            '<p>seen words</p><p hidden>not</p><p style="display: none">not</p>',
            "seen words",
        ),
        (
            "<form><h1>Whole page</h1><p>lies in one form</p></form>",
            "Whole page\n\nlies in one form",
        ),
        (
            "<article><header><h1>Hi</h1></header><div><p>Yes</p></div></article>",
            "Hi\n\nYes",
        ),
        ("<div>first half</div><div>other half</div>", "first half"),
    ],
)
def test_parses_html_like_a_browser(html, text):
    assert main_text(html, {}) == text


@pytest.mark.parametrize("seed", range(10))
def test_find_max_subarray_matches_brute_force(seed):
    scores = random.Random(seed).choices(range(-5, 5), k=40)
    max_sum = max(sum(scores[start:stop]) for start, stop in combinations(range(41), 2))
    assert sum(scores[find_max_subarray(scores)]) == max_sum


def test_empty_input_yields_no_weights_or_rows(spark):
    pages = spark.createDataFrame([], "html string")
    assert (
        learn_weights(label_pages_from_markup(pages)) == {}
        and extract_text(pages, {}).count() == 0
    )
