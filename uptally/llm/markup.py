"""A lenient HTML tokenizer that emits tags and text runs, each labelled with its page zone."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Zones inferred from an element's markup: unmarked, article content, boilerplate outside the
# article (such as menus and adverts), and boilerplate nested inside the article.
PLAIN = "plain"
ARTICLE = "article"
FURNITURE = "furniture"
INSET = "inset"

INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = "script style title textarea noscript template iframe svg".split()
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
# Elements implicitly closed by the next start tag with the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())
# Keywords in a class, id or role that indicate an element's purpose.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_NON_RENDERED_END_TAGS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for name in NON_RENDERED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes such as "has-sidebar" or "category-social" describe a page, not the element.
_QUALIFIER = re.compile(r"\b(?:has|with|without|no|category|tag)[-_]\S*")


class Token(NamedTuple):
    """A tag, or the ``text`` between two tags. For text, ``name`` is the enclosing block tag, or ``a`` inside a link.

    ``depth`` is the number of open elements after the token.
    """

    name: str
    zone: str
    text: str | None
    depth: int


def tokenize_html(html: str) -> list[Token]:
    """Return a page's tokens in document order, skipping comments, scripts and other non-rendered elements."""
    tokens = list(_scan(html, rescue=False))
    prose = (
        text.strip()
        for name, zone, text, _ in tokens
        if text and zone == PLAIN and name != "a"
    )
    if not any(token.zone == ARTICLE for token in tokens) and not any(prose):
        # The article may be nested in an unclosed menu or a page-wide form and misclassified as boilerplate.
        return list(_scan(html, rescue=True))
    return tokens


def numbered_blocks(tokens: list[Token]) -> Iterator[tuple[int, Token]]:
    """Yield ``(block_id, token)`` pairs. Every non-inline tag starts a new block."""
    block_id = 0
    for token in tokens:
        block_id += token.text is None and token.name not in INLINE_TAGS
        yield block_id, token


def block_texts(tokens: list[Token], zones: tuple[str, ...]) -> dict[int, str]:
    """Return each block's text in the given zones, keyed by block id, with whitespace collapsed."""
    parts: dict[int, list[str]] = {}
    for block_id, (_, zone, text, _) in numbered_blocks(tokens):
        if text and zone in zones:
            parts.setdefault(block_id, []).append(text)
    texts = {
        block_id: " ".join("".join(texts).split()) for block_id, texts in parts.items()
    }
    return {block_id: text for block_id, text in texts.items() if text}


def _scan(html: str, rescue: bool) -> Iterator[Token]:
    stack = [("", PLAIN, "body")]
    open_counts = Counter()
    pos = 0
    while True:
        match = _MARKUP.search(html, pos)
        _, zone, block = stack[-1]
        if text := html[pos : match.start() if match else None]:
            yield Token(block, zone, unescape(text), len(stack) - 1)
        if not match:
            return
        pos, (closing, name, attributes) = match.end(), match.groups()
        if not name:
            continue
        name = name.lower()
        if name in _NON_RENDERED_END_TAGS:
            if not closing and not attributes.endswith("/"):
                end_tag = _NON_RENDERED_END_TAGS[name].search(html, pos)
                pos = end_tag.end() if end_tag else len(html)
            continue
        if closing or name in IMPLICITLY_CLOSED_TAGS and stack[-1][2] == name:
            while open_counts[name]:
                closed_tag, zone, _ = stack.pop()
                open_counts[closed_tag] -= 1
                if closed_tag == name:
                    break
        if not closing and name not in VOID:
            _, zone, block = stack[-1]
            zone = _resolve_zone(
                name, _classify_element(name, attributes), zone, rescue
            )
            stack.append(
                (
                    name,
                    zone,
                    (
                        block
                        if block == "a" or name in INLINE_TAGS and name != "a"
                        else name
                    ),
                )
            )
            open_counts[name] += 1
        yield Token(name, zone, None, len(stack) - 1)


def _resolve_zone(name: str, element_zone: str, parent_zone: str, rescue: bool) -> str:
    if element_zone == FURNITURE:
        return INSET if parent_zone in (ARTICLE, INSET) else FURNITURE
    # Comments and teasers are often marked up as articles too, so normally only <main> overrides a boilerplate parent.
    if element_zone == ARTICLE and (
        parent_zone == PLAIN or name == "main" or rescue and parent_zone == FURNITURE
    ):
        return ARTICLE
    return parent_zone


@lru_cache(4096)
def _classify_element(name: str, attributes: str) -> str:
    if name in ("html", "body", "main"):
        return ARTICLE if name == "main" else PLAIN
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    if (
        name in BOILERPLATE_TAGS
        or "hidden" in attrs
        or _HIDING_STYLE.search(attrs.get("style", ""))
    ):
        return FURNITURE
    labels = _QUALIFIER.sub(
        "", " ".join(attrs.get(key, "") for key in ("class", "id", "role", "itemprop"))
    )
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", labels)}
    if words & BOILERPLATE_WORDS:
        return FURNITURE
    return (
        ARTICLE
        if name == "article" or words & ARTICLE_WORDS and name not in INLINE_TAGS
        else PLAIN
    )
