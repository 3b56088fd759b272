"""Learn the words and stems that indicate toxic documents, in any language covered by the labels."""

import string
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    posexplode,
    when,
)
from xxhash import xxh32_intdigest

from uptally.llm.tasks import (
    from_raw_bytes,
    to_list_array,
    to_raw_bytes,
    store,
    apply_arrow_udf,
)
from uptally.llm.words import TokenizedTexts, iter_shingle_blocks
from uptally.operators.joins import with_group_aggregates

STEM_LENGTHS = (4, 5, 6, 8)
# Suffix that marks a stem. Words contain no whitespace, so a stem never collides with a word.
STEM_MARK = " "
# A term must be this many times as common in toxic documents as in clean ones.
MIN_LIFT = 15
MIN_DOCUMENT_FREQUENCY = 2

# Maps leetspeak characters to the letters they replace in obfuscated words.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)


@dataclass(frozen=True)
class Lexicon:
    """Words and stems (word prefixes), in the form returned by :func:`decode_leetspeak`."""

    words: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()

    def has_word(self, tokens: pa.Array) -> np.ndarray:
        return is_in(tokens, self.words)

    def has_stem(self, tokens: pa.Array) -> np.ndarray:
        matches = np.zeros(len(tokens), bool)
        for length in {len(stem) for stem in self.stems}:
            matches |= is_in(pc.utf8_slice_codeunits(tokens, 0, length), self.stems)
        return matches


def is_in(tokens: pa.Array, terms: tuple[str, ...]) -> np.ndarray:
    return np.asarray(pc.is_in(tokens, pa.array(terms, pa.string())))


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, string.punctuation + "¡¿«»‘’“”„…"))


def decode_leetspeak(words: pa.Array) -> pa.Array:
    """Replace look-alike digits and symbols in normalized words with the corresponding letters."""
    data, offsets = to_raw_bytes(words)
    return from_raw_bytes(_LEETSPEAK_TABLE.take(data), offsets, pa.string())


def learn_lexicons(sample: DataFrame, num_folds: int) -> list[Lexicon]:
    """Return one lexicon per held-out ``fold`` of a labelled sample, followed by one learned from all folds.

    A term is a candidate if it is far more common in toxic documents. Many terms qualify by chance,
    so each toxic document then votes only for its strongest candidates: those with at least half
    the support (toxic document frequency) of its most frequent one.
    """
    sample = _deduplicate_sample(sample)
    doc_counts = {
        (fold, label): count
        for fold, label, count in sample.groupBy("fold", "label").count().collect()
    }
    terms = sample.withColumn(
        "term", explode(apply_arrow_udf(_extract_terms, "array<string>", "text"))
    ).drop("text")

    def compute_support(held_out: int) -> Column:
        is_train = col("fold") != held_out
        toxic = count_if(is_train & col("label"))
        clean = count_if(is_train & ~col("label"))
        total_toxic, total_clean = (
            sum(
                count
                for (fold, doc_label), count in doc_counts.items()
                if fold != held_out and doc_label == label
            )
            for label in (True, False)
        )
        is_candidate = (toxic >= MIN_DOCUMENT_FREQUENCY) & (
            toxic * total_clean >= MIN_LIFT * (clean + 0.5) * total_toxic
        )
        return when(is_candidate, toxic)

    candidates = terms.groupBy("term").agg(
        array(*map(compute_support, range(num_folds + 1))).alias("evidence")
    )
    candidates = candidates.select(
        "term", posexplode("evidence").alias("left_out", "support")
    ).dropna()
    doc_candidates = (
        terms.filter("label")
        .join(candidates, "term")
        .filter(col("fold") != col("left_out"))
    )
    max_support = F.max("support").over(
        Window.partitionBy("doc_id", "left_out", col("term").endswith(STEM_MARK))
    )
    top_candidates = doc_candidates.withColumn("best", max_support).filter(
        2 * col("support") >= col("best")
    )
    votes = top_candidates.groupBy("left_out", "term").count()
    selected_terms = sorted(
        votes.filter(col("count") >= MIN_DOCUMENT_FREQUENCY).drop("count").collect()
    )

    def build_lexicon(held_out: int) -> Lexicon:
        fold_terms = [term for fold, term in selected_terms if fold == held_out]
        stems = tuple(
            term.removesuffix(STEM_MARK)
            for term in fold_terms
            if term.endswith(STEM_MARK)
        )
        return Lexicon(
            tuple(term for term in fold_terms if not term.endswith(STEM_MARK)), stems
        )

    return [build_lexicon(held_out) for held_out in range(num_folds + 1)]


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep about one document per near-duplicate cluster, so copies do not inflate the lift of rare words."""
    hashes = sample.select(
        "doc_id",
        explode(apply_arrow_udf(_min_shingle_hashes, "array<bigint>", "text")).alias(
            "mark"
        ),
    )
    hashes = with_group_aggregates(
        store(hashes, "marks"), ["mark"], first=F.min("doc_id")
    )
    duplicates = store(
        hashes.filter(col("doc_id") != col("first")).select("doc_id").distinct(),
        "copies",
    )
    return sample.join(broadcast(duplicates), "doc_id", "left_anti")


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    signatures = []
    for text in texts.cast(pa.binary()).to_pylist():
        blocks = (list(shingles) or [text] for shingles in iter_shingle_blocks(text, 5))
        min_hashes = [
            [min(map(xxh32_intdigest, shingles, repeat(seed))) for seed in range(2)]
            for shingles in blocks
        ]
        signatures.append([min(hashes) for hashes in zip(*min_hashes)])
    return pa.array(signatures, pa.list_(pa.int64()))


def _extract_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct words and stems of each text."""
    tokenized = TokenizedTexts(texts)
    words = decode_leetspeak(normalize_words(tokenized.vocabulary))
    stems = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), STEM_MARK, "")
        for n in STEM_LENGTHS
    ]
    terms = pa.concat_arrays([words, *stems]).dictionary_encode()
    text_ids, word_ids, _ = tokenized.distinct(tokenized.ids)
    long_enough = (
        pc.utf8_length(words).to_numpy()[word_ids]
        >= np.array([1, *STEM_LENGTHS])[:, None]
    )
    term_ids = terms.indices.to_numpy().reshape(len(stems) + 1, -1)[:, word_ids]
    pairs, _ = np.unique((text_ids << 32 | term_ids)[long_enough], return_counts=True)
    return to_list_array(
        np.bincount(pairs >> 32, minlength=len(texts)),
        terms.dictionary.take(pairs & (2**32 - 1)),
    )
