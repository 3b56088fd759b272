"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation"
(2009). A word's score is the probability that words of its kind are content. A tag's penalty is proportional
to the probability that tags of its kind are outside the content. A token's kind is its name and zone.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, inline

from uptally.llm.markup import (
    ARTICLE,
    FURNITURE,
    INLINE_TAGS,
    INSET,
    PLAIN,
    Token,
    block_texts,
    numbered_blocks,
)
from uptally.llm.outline import (
    HEADING_TAGS,
    CONTENT_ZONES,
    TO_NON_ARTICLE_ZONE,
    parse_page,
)
from uptally.llm.rows import sample_keys, text_of
from uptally.llm.tasks import apply_arrow_udf

TAG_COST = 20.0
# Pseudocount: the prior has the same weight as this many labelled tokens.
PRIOR_TOKENS = 20
# The zone of unmarked tokens on a page that marks an article somewhere else.
OUTSIDE = "outside"
PROSE_TAGS = INLINE_TAGS | HEADING_TAGS | frozenset("blockquote br p pre".split())
CONTAINER_TAGS = frozenset("div section table td".split())
# Token name for container tags with no adjacent text. These separate page regions rather than paragraphs.
LAYOUT = "#layout"
TOKEN_COUNTS_SCHEMA = "array<struct<is_word boolean, zone string, name string, inside bigint, total bigint>>"

TokenKind = tuple[bool, str, str]
Weights = Mapping[TokenKind, float]


def label_by_landmarks(pages: DataFrame, sample_rows: int = 4_000) -> DataFrame:
    """Sample up to ``sample_rows`` pages and automatically label those whose markup identifies the article.

    Returns ``html`` and ``content`` (the article's blocks), in the format :func:`fit_weights` expects.
    """
    sample = pages.select("page_id", "html").join(
        broadcast(sample_keys(pages, "page_id", sample_rows)), "page_id"
    )
    sample = sample.groupBy("page_id").agg(F.min(text_of("html")).alias("html"))
    return sample.select(
        "html",
        apply_arrow_udf(_extract_landmark_blocks, "array<string>", "html").alias(
            "content"
        ),
    )


def fit_weights(labelled: DataFrame) -> dict[TokenKind, float]:
    """Learn token weights from pages (``html``) and the texts of their content blocks (``content``).

    Pages with null or empty content are ignored. Unseen token kinds fall back to a default weight.
    """
    counts = labelled.select(
        inline(
            apply_arrow_udf(
                _count_token_kinds, TOKEN_COUNTS_SCHEMA, text_of("html"), "content"
            )
        )
    )
    weights = {}
    for *kind, inside, total in (
        counts.groupBy("is_word", "zone", "name").sum("inside", "total").collect()
    ):
        content_prob = (inside + PRIOR_TOKENS * _prior_content_share(*kind)) / (
            total + PRIOR_TOKENS
        )
        weights[tuple(kind)] = _token_weight(kind[0], content_prob)
    return weights


def main_text(weights: Weights, column: str = "html") -> Column:
    """Extract the blocks of a page's highest-scoring region as decoded, single-spaced text.

    Boilerplate identified by the markup, such as adverts and forms, is excluded even inside the region.
    Null, empty and wordless pages yield an empty string. Malformed markup is parsed on a best-effort
    basis. Ties go to the first region.
    """
    return apply_arrow_udf(
        partial(_extract_main_text, weights=dict(weights)), "string", text_of(column)
    )


def best_region(scores: Iterable[float]) -> slice:
    """Return the slice of the maximum-sum subarray (Kadane's algorithm), which is empty if no score is positive."""
    best_sum = 0.0
    region = slice(0, 0)
    running_sum = 0.0
    start = 0
    for pos, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, pos
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            region = slice(start, pos + 1)
    return region


def _extract_main_text(pages: pa.Array, weights: dict[TokenKind, float]) -> pa.Array:
    def get_weight(kind: TokenKind) -> float:
        return (
            weights[kind]
            if kind in weights
            else _token_weight(kind[0], _prior_content_share(*kind))
        )

    texts = []
    for html in pages.to_pylist():
        tokens = parse_page(html)
        region = best_region(
            size * get_weight(kind) for kind, size in _classify_tokens(tokens)
        )
        texts.append(" ".join(block_texts(tokens[region], CONTENT_ZONES).values()))
    return pa.array(texts, pa.string())


def _extract_landmark_blocks(pages: pa.Array) -> pa.Array:
    blocks = [
        list(block_texts(parse_page(html), (ARTICLE,)).values())
        for html in pages.to_pylist()
    ]
    return pa.array(blocks, pa.list_(pa.string()))


def _count_token_kinds(pages: pa.Array, contents: pa.Array) -> pa.Array:
    rows = []
    for html, content in zip(pages.to_pylist(), contents.to_pylist()):
        tokens, content_counts, total_counts = parse_page(html), Counter(), Counter()
        labels = _label_tokens(tokens, set(content or ()))
        # Augment with a copy that has no article markers, so the weights generalize to pages without them.
        unmarked = [
            token._replace(zone=TO_NON_ARTICLE_ZONE.get(token.zone, token.zone))
            for token in tokens
        ]
        for (kind, size), label in zip(
            _classify_tokens(tokens) + _classify_tokens(unmarked), labels * 2
        ):
            content_counts[kind] += size * label
            total_counts[kind] += size
        rows.append(
            [(*kind, content_counts[kind], size) for kind, size in total_counts.items()]
        )
    kind = {"is_word": pa.bool_(), "zone": pa.string(), "name": pa.string()}
    return pa.array(
        rows, pa.list_(pa.struct(kind | {"inside": pa.int64(), "total": pa.int64()}))
    )


def _label_tokens(tokens: list[Token], content: set[str]) -> list[bool]:
    """Return whether each token is content, or an empty list if no block matches ``content``."""
    blocks = block_texts(tokens, CONTENT_ZONES)
    content_ids = {block_id for block_id, text in blocks.items() if text in content}
    if not content_ids:
        return []
    first_id = min(content_ids)
    last_id = max(content_ids)
    prev_id = max((block_id for block_id in blocks if block_id < first_id), default=-1)
    next_id = min(
        (block_id for block_id in blocks if block_id > last_id), default=len(tokens)
    )

    def is_content(block_id: int, token: Token) -> bool:
        if token.text:
            return block_id in content_ids and token.zone in CONTENT_ZONES
        # The tags that open and close the content are part of it.
        can_wrap_content = (
            token.zone == ARTICLE or token.zone == PLAIN and token.name in PROSE_TAGS
        )
        return (
            first_id < block_id <= last_id
            or can_wrap_content
            and prev_id < block_id <= next_id
        )

    return [is_content(block_id, token) for block_id, token in numbered_blocks(tokens)]


def _classify_tokens(tokens: list[Token]) -> list[tuple[TokenKind, int]]:
    """Return each token's kind and size. The size is 1 for a tag and the word count for text."""
    sizes = [len(text.split()) if text else 1 for _, _, text, _ in tokens]
    names = [token.name for token in tokens]
    non_blank = [pos for pos, size in enumerate(sizes) if size]
    for left, pos, right in zip(non_blank, non_blank[1:], non_blank[2:]):
        if names[pos] in CONTAINER_TAGS and not any(
            tokens[n].text or names[n] in INLINE_TAGS for n in (left, right)
        ):
            names[pos] = LAYOUT
    has_article = any(
        tokens[pos].zone == ARTICLE and tokens[pos].text for pos in non_blank
    )
    return [
        (
            (
                text is not None,
                OUTSIDE if has_article and zone == PLAIN else zone,
                name,
            ),
            size,
        )
        for (_, zone, text, _), name, size in zip(tokens, names, sizes)
    ]


def _token_weight(is_word: bool, content_prob: float) -> float:
    return content_prob if is_word else -TAG_COST * (1 - content_prob)


def _prior_content_share(is_word: bool, zone: str, name: str) -> float:
    """Return the prior probability that a token of this kind is content."""
    if zone == PLAIN and is_word:
        return 0.1 if name == "a" else 0.8
    if zone == PLAIN:
        return 0.99 if name in PROSE_TAGS else 0.01 if name == LAYOUT else 0.9
    if zone == INSET:
        return 0.001 if is_word else 0.9999
    return {ARTICLE: 0.9999, OUTSIDE: 0.05, FURNITURE: 0.001}[zone]
