"""Split a web page into text blocks. Accepts any input and runs in linear time."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Page zones inferred from the markup, from least to most likely to contain the main content.
CHROME, PAGE, MAIN, ARTICLE = range(4)

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADINGS = {f"h{level}": level for level in range(1, 7)}
# Elements that are implicitly closed by any of the listed start tags.
CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, roles and class/id keywords that identify page chrome (boilerplate) and main content.
CHROME_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
SIDE_TAGS = ("aside", "dialog", "footer", "nav", "template")
CHROME_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr mainmenu
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply respond search share sharing sidebar sidenav signup social sponsor sponsored submenu subscribe toolbar
    topbar topnav widget""".split()
)
ARTICLE_NAME_PATTERN = re.compile(
    r"(?:article|entry|post|story)(?:[-_]*(?:body|content|text))?"
)
MAIN_NAME_PATTERN = re.compile(r"main|(?:main[-_]*|page[-_]*)?content")
# Matches word boundaries in names such as cookieBanner. Generated names change case too often to match.
CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
# Classes such as has-sidebar or tag-cookies describe a property of an element, not its role.
QUALIFIER_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_].*")

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>])
        (?:[^>]*+(?<=/)> | .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block. `continues` is true if it and the previous block are paragraphs with the same parent."""

    text: str
    link_chars: int
    zone: int
    heading: int
    continues: bool


class _Element(NamedTuple):
    """An open element and its inherited state. `position` is its offset in the page; `depth` is its stack index."""

    tag: str = ""
    position: int = 0
    depth: int = 0
    block_tag: str = ""
    block_parent: int = 0
    zone: int = PAGE
    # Depth of an enclosing article that is currently classified as chrome because of a class or a form.
    buried_article: int = 0
    heading: int = 0
    in_link: bool = False
    in_header: bool = False


def _open_element(
    parent: _Element, tag: str, attribute_text: str, position: int
) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    raw_names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = (
        f"{raw_names} {CAMEL_CASE_BOUNDARY_PATTERN.sub('-', raw_names)}".lower().split()
    )
    is_root = tag in ("html", "body")
    is_block = tag in BLOCK_TAGS
    if is_root or tag in HEADINGS or parent.block_tag == "pre":
        names = []
    words = {
        word
        for name in names
        for word in re.findall("[a-z]+", QUALIFIER_PATTERN.sub("", name))
    }
    is_article = tag == "article" or any(map(ARTICLE_NAME_PATTERN.fullmatch, names))
    article_depth = 0
    if (
        tag in CHROME_TAGS
        or "hidden" in attributes
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        zone = CHROME
    elif tag == "main" or attributes.get("role", "").lower() == "main":
        # Treat ancestors of the main element, such as a form around the whole page, as layout wrappers.
        zone = max(parent.zone, MAIN)
    elif parent.zone == CHROME or words & CHROME_WORDS:
        zone = CHROME
        article_depth = (
            parent.depth + 1
            if is_article
            else 0 if words & CHROME_WORDS else parent.buried_article
        )
    elif is_article:
        zone = ARTICLE
    else:
        zone = max(
            parent.zone, MAIN if any(map(MAIN_NAME_PATTERN.fullmatch, names)) else PAGE
        )
    is_header = tag == "header" or "header" in words
    return _Element(
        tag=tag,
        position=0 if is_root else position,
        depth=parent.depth + 1,
        block_tag=tag if is_block else parent.block_tag,
        block_parent=parent.position if is_block else parent.block_parent,
        zone=CHROME if is_header and zone == PAGE else zone,
        buried_article=article_depth,
        heading=HEADINGS.get(tag, 0 if is_block else parent.heading),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        in_header=(parent.in_header or is_header) and not (is_article or tag == "main"),
    )


def _iter_text_runs(page: str) -> Iterator[tuple[str, _Element, bool]]:
    """Yield each text run between tags, its enclosing element, and whether it ends the current block."""
    stack = [_Element()]
    open_tags = Counter()
    position = 0

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    for markup in MARKUP_PATTERN.finditer(page):
        tag = (markup["tag"] or "").lower()
        yield page[position : markup.start()] + " " * (tag == "br"), stack[
            -1
        ], tag in BLOCK_TAGS
        position = markup.end()
        if markup["end"]:
            close_element(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and (tag == "a" or not markup["attributes"].endswith("/"))
        ):
            while tag in CLOSED_BY.get(stack[-1].block_tag, ()):
                close_element(stack[-1].block_tag)
            stack.append(_open_element(stack[-1], tag, markup["attributes"], position))
            open_tags[tag] += 1
            # The article containing the title is the main content, so treat its ancestors as layout wrappers too.
            if (
                tag == "h1"
                and (depth := stack[-1].buried_article)
                and not any(map(open_tags.get, SIDE_TAGS))
            ):
                stack[depth:] = [
                    element._replace(zone=ARTICLE, buried_article=0)
                    for element in stack[depth:]
                ]
    yield page[position:], stack[-1], True


def _join_and_normalize_whitespace(runs: list[str]) -> str:
    return " ".join("".join(runs).split())


def split_blocks(page: str) -> Iterator[Block]:
    """Yield the page's non-empty text blocks in document order, skipping text marked up as chrome.

    Character references are decoded, and whitespace is trimmed and collapsed. For headers inside the
    content, only the headings are kept.
    """
    runs = []
    link_runs = []
    first_element = None
    prev_parent = 0
    for text, element, ends_block in _iter_text_runs(page):
        if (
            text
            and element.zone != CHROME
            and (element.heading or not element.in_header)
        ):
            runs.append(html.unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))
            if element.in_link:
                link_runs.append(runs[-1])
            if first_element is None and runs[-1].strip():
                first_element = element
        if ends_block:
            if first_element is not None:
                parent = (
                    first_element.block_parent if first_element.block_tag == "p" else 0
                )
                yield Block(
                    _join_and_normalize_whitespace(runs),
                    len(_join_and_normalize_whitespace(link_runs)),
                    first_element.zone,
                    first_element.heading,
                    0 < parent == prev_parent,
                )
                prev_parent = parent
            runs, link_runs, first_element = [], [], None
