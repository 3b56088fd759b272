"""Refine page zones from the document outline where element names are not informative."""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

from uptally.llm.markup import (
    ARTICLE,
    FURNITURE,
    INSET,
    PLAIN,
    Token,
    numbered_blocks,
    tokenize_html,
)

CONTENT_ZONES = (ARTICLE, PLAIN)
TO_NON_ARTICLE_ZONE = {ARTICLE: PLAIN, INSET: FURNITURE}
TO_BOILERPLATE_ZONE = {ARTICLE: INSET, PLAIN: FURNITURE}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Shorter text after a headline is treated as a byline or teaser rather than an article body.
MIN_PROSE_WORDS = 20

# Comment thread headings and comment bylines in English, French, German and Spanish.
_THREAD_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|commentaires?|kommentare?|comentarios?)( ?\(\d+\))?"
    r"|\d+ (replies|responses)|leave a (comment|reply)",
    re.IGNORECASE,
)
_BY_LINE = re.compile(r".{1,40} (says|wrote|dit|a écrit|sagt|schrieb|dice|escribió) ?:")


def parse_page(html: str) -> list[Token]:
    """Tokenize a page and correct the token zones using its outline.

    An ``article`` element with a headline and prose takes precedence over wrappers and teasers with
    article-like names. Its headline is included even inside a header, while articles nested after its
    prose are excluded. An element that follows prose and starts with text such as "3 comments" or
    "Ann wrote:" is treated as a comment thread.
    """
    tokens = tokenize_html(html)
    articles = [
        (span, *found)
        for span in _find_articles(tokens, range(len(tokens)))
        if (found := _find_headline_and_prose(tokens, span))
    ]
    if articles:
        _remap_zones(
            tokens,
            set(range(len(tokens))).difference(*(span for span, _, _ in articles)),
            TO_NON_ARTICLE_ZONE,
        )
    for span, headline, prose_idx in articles:
        _remap_zones(tokens, headline, {INSET: ARTICLE})
        for nested in _find_articles(tokens, range(prose_idx, span.stop)):
            _remap_zones(tokens, nested, TO_BOILERPLATE_ZONE)
    for thread in _find_comment_threads(tokens):
        _remap_zones(tokens, thread, TO_BOILERPLATE_ZONE)
    return tokens


def _find_articles(tokens: list[Token], search_range: range) -> Iterator[range]:
    """Yield the token spans of the outermost ``article`` elements that start in ``search_range``."""
    span = range(0)
    for idx in search_range:
        name, zone, _, depth = tokens[idx]
        is_start_tag = idx == 0 or depth > tokens[idx - 1].depth
        if is_start_tag and (name, zone) == ("article", ARTICLE) and idx >= span.stop:
            yield (span := _rest_of_element(tokens, idx, depth))


def _find_headline_and_prose(
    tokens: list[Token], article: range
) -> tuple[range, int] | None:
    """Return the headline span and the index where the prose after it reaches ``MIN_PROSE_WORDS``, or ``None``."""
    start = next((idx for idx in article if tokens[idx].name == "h1"), article.stop)
    word_count = 0
    for idx in range(start, article.stop):
        word_count += _count_prose_words(tokens[idx])
        if word_count >= MIN_PROSE_WORDS:
            return _rest_of_element(tokens, start, tokens[start].depth), idx
    return None


def _find_comment_threads(tokens: list[Token]) -> Iterator[range]:
    """Yield the token span of each element containing reader comments, starting at its first line."""
    block_ids = [block_id for block_id, _ in numbered_blocks(tokens)]
    text_indices = (
        idx
        for idx, token in enumerate(tokens)
        if token.text and not token.text.isspace()
    )
    blocks = [
        list(indices) for _, indices in groupby(text_indices, block_ids.__getitem__)
    ]
    word_count = 0
    thread = range(0)
    for prev_block, block, next_block in zip(blocks, blocks[1:], blocks[2:]):
        gap, name = tokens[prev_block[-1] : block[0]], tokens[block[-1]].name
        if any(token.name == "h1" for token in gap):
            word_count = 0
        elif word_count < MIN_PROSE_WORDS:
            word_count += sum(_count_prose_words(tokens[idx]) for idx in prev_block)
        if word_count < MIN_PROSE_WORDS or name in ("a", "p") or block[0] < thread.stop:
            continue
        text = " ".join(word for idx in block for word in tokens[idx].text.split())
        if (
            _BY_LINE.fullmatch(text)
            or name in HEADING_TAGS
            and _THREAD_HEADING.fullmatch(text)
        ):
            depth = min(token.depth for token in tokens[block[-1] : next_block[0]])
            if depth > min(token.depth for token in gap):
                yield (thread := _rest_of_element(tokens, block[0], depth))


def _count_prose_words(token: Token) -> int:
    is_prose = (
        token.text
        and token.zone in CONTENT_ZONES
        and token.name != "a"
        and token.name not in HEADING_TAGS
    )
    return len(token.text.split(maxsplit=MIN_PROSE_WORDS)) if is_prose else 0


def _rest_of_element(tokens: list[Token], start: int, depth: int) -> range:
    """Return the token span from ``start`` through the closing tag of the element at ``depth``."""
    ends = (idx + 1 for idx in range(start, len(tokens)) if tokens[idx].depth < depth)
    return range(start, next(ends, len(tokens)))


def _remap_zones(
    tokens: list[Token], indices: Iterable[int], zone_map: Mapping[str, str]
) -> None:
    for idx in indices:
        if (zone := tokens[idx].zone) in zone_map:
            tokens[idx] = tokens[idx]._replace(zone=zone_map[zone])
