"""Extract one line of text per HTML block and classify it by its markup."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
# Tags, and keywords in a role, class or id, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related search share sidebar social sponsor
    sponsored subscribe""".split()
)
# These elements are implicitly closed by a sibling's start tag.
_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
}

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<(?:
      !--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|iframe|template)(?![^\s/>]).*?(?:</\1\s*>|\Z)
    | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
    | [!?/][^>]*+(?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_SELF_CLOSING = (" /", '"/', "'/")
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Numeric references longer than any code point, which may exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class LineCategory(IntEnum):
    """Markup-based classification of a line. `FURNITURE` denotes boilerplate."""

    FURNITURE = 0
    UNDECIDED = 1
    ARTICLE = 2


class Line(NamedTuple):
    text: str
    standing: LineCategory


class _Scope(NamedTuple):
    """An open element and the context flags that apply to its text."""

    tag: str = ""
    block: str = ""
    furniture: bool = False
    header: bool = False
    main: bool = False
    article: bool = False
    prose: bool = False
    link: bool = False


def page_lines(html: str) -> list[Line]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed.

    If the page has an `article` or, failing that, a `main` section, everything outside it is
    boilerplate. Paragraphs, headings, lists and tables in an `article` are classified as article
    content; the rest is undecided.
    """
    blocks = _blocks(html)
    content_scopes = [scope for _, scope in blocks if not scope.furniture]
    has_article = any(scope.article for scope in content_scopes)
    has_main = any(scope.main for scope in content_scopes)

    def classify(scope: _Scope) -> LineCategory:
        in_content = scope.article if has_article else scope.main or not has_main
        if scope.furniture or not in_content:
            return LineCategory.FURNITURE
        return (
            LineCategory.ARTICLE
            if scope.article and scope.prose
            else LineCategory.UNDECIDED
        )

    return [Line(text, classify(scope)) for text, scope in blocks]


def _blocks(html: str) -> list[tuple[str, _Scope]]:
    scopes, open_tags = [_Scope()], Counter()
    blocks, runs, cursor = [], [], 0

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = scopes.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    for markup in _MARKUP.finditer(html):
        if markup.start() > cursor:
            runs.append((html[cursor : markup.start()], scopes[-1]))
        cursor = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        if runs and tag in BLOCK_TAGS:
            blocks.append(_merge_text_runs(runs))
            runs = []
        if markup["closes"]:
            close_element(tag)
        elif tag not in VOID_TAGS and not f" {markup['attributes']}".endswith(
            _SELF_CLOSING
        ):
            while tag in _CLOSED_BY.get(scopes[-1].block, ()):
                close_element(scopes[-1].block)
            scopes.append(_enter_scope(scopes[-1], tag, markup["attributes"]))
            open_tags[tag] += 1
    blocks.append(_merge_text_runs([*runs, (html[cursor:], scopes[-1])]))
    return [block for block in blocks if block[0]]


def _enter_scope(parent: _Scope, tag: str, attributes: str) -> _Scope:
    markers = (
        _attribute_markers(attributes)
        if attributes and tag not in ("html", "body")
        else frozenset()
    )
    is_main = tag == "main" or "role=main" in markers
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or "hidden=" in markers
        or bool(markers & BOILERPLATE_WORDS)
    )
    return _Scope(
        tag,
        tag if tag in BLOCK_TAGS else parent.block,
        # Reset at `main`: a whole page may be inside a form or a wrapper named after its sidebar.
        (parent.furniture or is_boilerplate) and not is_main,
        (parent.header or tag == "header" or "header" in markers) and not is_main,
        parent.main or is_main,
        parent.article or tag == "article" or "articlebody" in markers,
        parent.prose or tag in PROSE_TAGS,
        parent.link or tag == "a",
    )


def _attribute_markers(attributes: str) -> set[str]:
    """Extract class, id, role and itemprop keywords, plus 'role=<value>' and 'hidden=' markers."""
    markers = set()
    for name, *value_groups in _ATTRIBUTE.findall(attributes.lower()):
        value = "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            for token in value.split():
                if not token.startswith(("has-", "with-", "no-", "tag-", "category-")):
                    markers.update(re.findall("[a-z]+", token))
        if name == "role":
            markers.add(f"role={value}")
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            markers.add("hidden=")
    return markers


def _merge_text_runs(runs: list[tuple[str, _Scope]]) -> tuple[str, _Scope]:
    """Join a block's text runs, removing inline boilerplate such as buttons from its content."""
    content_scopes = [
        scope for text, scope in runs if not scope.furniture and text.strip()
    ]
    fragments = (
        text for text, scope in runs if not (content_scopes and scope.furniture)
    )
    text = " ".join("".join(map(_unescape_html, fragments)).split())
    if not content_scopes:
        return text, _Scope(furniture=True)
    scope = content_scopes[0]
    is_title = scope.block in HEADING_TAGS and (scope.article or scope.main)
    is_menu = all(s.link for s in content_scopes) and not (
        scope.article and scope.prose
    )
    if (scope.header or is_menu) and not is_title:
        return text, _Scope(furniture=True)
    return text, scope


def _unescape_html(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
