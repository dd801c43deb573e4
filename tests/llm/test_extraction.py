import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.extraction import extract_main_text
from quayside.llm.html_blocks import split_blocks
from tests.helpers import to_multiset, get_query_plan
from tests.llm.corpus import PAGES_SCHEMA, generate_prose, table

LONG, LONGER, OTHER = (" ".join(generate_prose(seed, 60).split()) for seed in range(3))
MEDIUM, SECOND_MEDIUM = (
    " ".join(generate_prose(seed, 18).split()) for seed in range(3, 5)
)
KEYWORDS = "cheap watches " * 20
LINKS = '<div><a href="/">Home</a> | <a href="/more">More</a></div>'
FRAGMENTS = "<p> </p> <li> <div </div> > <![ <!-- --> <script> &# 9 ; a = ' \" / <a> &nbsp;".split()

# Synthetic HTML pages and their expected extracted text.
CASES = {
    "chrome around an article": (
        f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style>
        <script>a = "</p>{OTHER}"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>{OTHER}</nav><div class="x">{OTHER}</div>
        <main><article class="tag-cookies"><header><h1><a href="/">Headline</a></h1><p>By someone</header><p>{LONG}
        <div class="ad-slot">{OTHER}</div><p>Yes.</p><p>{KEYWORDS}</p>{LINKS}<form><p>{OTHER}</p></form><p>End
        <section id="comments"><article>{OTHER}</article></section></article></main>
        <aside>{OTHER}</aside><div class="cookie-notice">{OTHER}</div><footer>{OTHER}</footer>""",
        f"Headline {LONG} Yes. {KEYWORDS}End",
    ),
    "short blocks between good ones stay": (
        f"{LINKS}<div>Log in</div><div>{LONG}</div><div>Aside.</div><div>{LONGER}</div><div>Imprint</div>{LINKS}",
        f"{LONG} Aside. {LONGER}",
    ),
    "goodness reaches the last near-good block": (
        f"<p>No<h1>Title</h1><p>Yes<p>{LONG}<p>Too<p>{MEDIUM}<p>No{LINKS}<p>{SECOND_MEDIUM}{LINKS}",
        f"Title Yes {LONG} Too {MEDIUM}",
    ),
    "long blocks without stop words go": (f"<p>{LONG}<p>No<p>{KEYWORDS}", LONG),
    "near-good blocks vouch for each other": (
        f"<p>No<p>{MEDIUM}<p>{SECOND_MEDIUM}",
        f"{MEDIUM} {SECOND_MEDIUM}",
    ),
    "a teaser is not the article": (
        f"<div>{LONG}</div>{LINKS}<article>Read on</article>",
        LONG,
    ),
    "a form around the page": (f"<form><main><p>{LONG}</main><p>{OTHER}</form>", LONG),
    "layout classes around the titled article": (
        f"""<div class="content-sidebar-wrap"><article><header><h1>Title</h1></header><p>Text</article>
        <div class="sidebar"><article><h2>Teaser</h2><p>{OTHER}</article></div><aside><article><h1>More</h1>""",
        "Title Text",
    ),
    "short paragraphs continue a good one": (
        f"<div><p>{LONG}<p>One.<p>Two.</div><div><p>No<p>No",
        f"{LONG} One. Two.",
    ),
    "references, inline tags and blanks": (
        '<article><P title="a>b">\n A&amp;B &lt;b&gt; <B>bo</B>ld<br>x\t\t&#x1F600;<!-- <p>no --> 1 < 2 </article>',
        "A&B <b> bold x \N{GRINNING FACE} 1 < 2",
    ),
    "hidden text and unclosed adverts": (
        '<article><p class="ad">No<p>a <span hidden>no</span>b<ul><li class="promo">No<li>c</ul>',
        "a b c",
    ),
    "very long": (f"<p>{LONG}<p>a" * 5000, " a ".join([LONG] * 5000)),
    "no text": ("<html><body><img src=x></body>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(i, name, html) for i, (name, (html, _)) in enumerate(CASES.items())],
    )
    return {row.url: row for row in extract_main_text(pages_df).collect()}


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert (extracted[name].text, extracted[name].n_chars) == (
        CASES[name][1],
        len(CASES[name][1]),
    )


def test_preserves_null_keys_and_duplicates_without_shuffle(spark):
    result_df = extract_main_text(
        table(spark, PAGES_SCHEMA, [(None, None, "<main>a")] * 2)
    )
    assert to_multiset(result_df) == to_multiset([(None, None, "a", 1, "G")] * 2)
    assert "Exchange" not in get_query_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).isEmpty()


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in split_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", '<a b="', "<div>", "</x>", "<script ", "9", "<b><p>"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.perf_counter()
    list(split_blocks("&#" + piece * 50_000))
    assert time.perf_counter() - start_time < 10
