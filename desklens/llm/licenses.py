"""Detect license notices with an exact set-similarity join, using only built-in Spark functions.

A token is a word bigram. A block of text matches a template if it contains enough of the template's
tokens, so a notice is detected even if it has been rewrapped or slightly reworded. The join
follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), adapted from
Jaccard similarity to containment.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collate,
    collect_set,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
)

from desklens.llm.corpus import select_keyed_texts
from desklens.llm.expressions import create_literal_df
from desklens.llm.notices import PHRASES, TEMPLATES
from desklens.sources.scratch import materialize

LabeledTexts = Sequence[tuple[str, str]]

# Phrases and templates are broadcast and their token counts collected, so their size is capped.
MAX_TOKENS = 200_000

# Digits, lowercase ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Equivalent on lowercased text. Java tests a class range by range, so named classes are faster.
_JAVA_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def scan_licenses(
    docs_df: DataFrame,
    threshold: float = 0.8,
    templates: LabeledTexts = TEMPLATES,
    phrases: LabeledTexts = PHRASES,
) -> DataFrame:
    """Find exact matches of ``phrases`` and blocks with at least ``threshold`` of a template.

    For every row, returns ``doc_id``, ``n_words`` and two sorted arrays: ``phrases`` (zero-based
    ``word`` offset and ``label`` of each match) and ``notices`` (block's starting ``word`` offset,
    ``label`` and ``containment`` of each match). Blocks overlap by half, with a stride of 1.25
    times the longest template, so every notice fits entirely within at least one block.

    A null or empty text has no words, and long texts are never truncated. Each row is matched on
    its own text, even if its id is null or duplicated. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vocabulary: dict[tuple[str, str], int] = {}
    phrase_tokens, template_tokens = (
        _tokenize_labeled_texts(texts, vocabulary) for texts in (phrases, templates)
    )
    words = _words(col("text"), all("".join(bigram).isascii() for bigram in vocabulary))
    words_df = select_keyed_texts(docs_df).select(
        "doc_key", "doc_id", words.alias("words")
    )
    positions_df = materialize(
        _find_token_matches(words_df, vocabulary), partition_by="is_end"
    )
    hits_df = positions_df.filter(~col("is_end")).select("doc_key", "word", "token")
    n_words = coalesce(col("word") + 1, lit(0)).cast("long")

    def group_matches(df: DataFrame, name: str) -> DataFrame:
        entry = struct(*df.drop("doc_key").columns)
        return df.groupBy("doc_key").agg(sort_array(collect_set(entry)).alias(name))

    return (
        positions_df.filter("is_end")
        .select("doc_key", "doc_id", n_words.alias("n_words"))
        .join(
            group_matches(_find_phrase_matches(hits_df, phrase_tokens), "phrases"),
            "doc_key",
            "left",
        )
        .join(
            group_matches(
                _find_template_matches(hits_df, template_tokens, threshold), "notices"
            ),
            "doc_key",
            "left",
        )
        .withColumns({name: coalesce(name, array()) for name in ("phrases", "notices")})
        .drop("doc_key")
    )


def _words(text: Column, is_ascii_vocabulary: bool) -> Column:
    # lower() is much faster than translate(), but also changes letters outside A-Z. With an ASCII
    # vocabulary, that only matters for the Kelvin sign, which lowercases to a plain k.
    is_ascii = length(text) == octet_length(text)
    can_use_lower = (
        ~text.contains("\N{KELVIN SIGN}") if is_ascii_vocabulary else is_ascii
    )
    # The collation makes the result independent of the JVM's locale.
    unicode_lowercased = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    lowercased = when(can_use_lower, unicode_lowercased).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_JAVA_WORD_PATTERN), 0)


def _tokenize_labeled_texts(
    labeled_texts: LabeledTexts, vocabulary: dict[tuple[str, str], int]
) -> list[tuple[str, list[int]]]:
    """Return each label with its ordered token ids, adding new tokens to ``vocabulary``."""
    tokenized = []
    for label, text in labeled_texts:
        pairs = pairwise(re.findall(_WORD_PATTERN, text.encode().lower().decode()))
        tokenized.append(
            (label, [vocabulary.setdefault(pair, len(vocabulary)) for pair in pairs])
        )
    sizes = [len(tokens) for _, tokens in tokenized]
    if 0 in sizes or sum(sizes) > MAX_TOKENS:
        raise ValueError(
            f"wordings need two words each and at most {MAX_TOKENS} words in all"
        )
    return tokenized


def _find_token_matches(
    words_df: DataFrame, vocabulary: dict[tuple[str, str], int]
) -> DataFrame:
    """Return the positions of vocabulary tokens. Other tokens cannot affect containment.

    Each text also yields one ``is_end`` row with the position of its last word (null if it has no
    words), which provides the word count without tokenizing the text again.
    """
    vocabulary_df = create_literal_df(
        words_df.sparkSession,
        [
            {"one": left, "next": right, "token": token}
            for (left, right), token in vocabulary.items()
        ],
        "one string, next string, token int",
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = arrays_zip(col("words").alias("one"), next_words.alias("next"))
    is_end = isnull("next")
    return (
        words_df.select(
            "doc_key", "doc_id", posexplode_outer(bigrams).alias("word", "pair")
        )
        .select("doc_key", "doc_id", "word", "pair.*")
        # Prefiltering on one word is cheaper than joining on the bigram, and drops most rows.
        .filter(is_end | col("next").isin(sorted({right for _, right in vocabulary})))
        .join(broadcast(vocabulary_df), ["one", "next"], "left")
        .filter(is_end | isnotnull("token"))
        .select("doc_key", "doc_id", "word", "token", is_end.alias("is_end"))
    )


def _find_phrase_matches(
    hits_df: DataFrame, phrases: list[tuple[str, list[int]]]
) -> DataFrame:
    """Return the positions where all tokens of a phrase occur consecutively and in order."""
    phrase_tokens_df = create_literal_df(
        hits_df.sparkSession,
        [
            {
                "phrase": phrase_id,
                "label": label,
                "size": len(tokens),
                "place": pos,
                "token": token,
            }
            for phrase_id, (label, tokens) in enumerate(phrases)
            for pos, token in enumerate(tokens)
        ],
        "phrase int, label string, size int, place int, token int",
    )
    return (
        hits_df.join(broadcast(phrase_tokens_df), "token")
        .withColumn("word", col("word") - col("place"))
        .groupBy("doc_key", "word", "phrase", "label", "size")
        # Duplicate rows share a key and repeat the same hits, so count distinct positions.
        .agg(size(collect_set("place")).alias("found"))
        .filter("found = size")
        .select("doc_key", "word", "label")
    )


def _find_template_matches(
    hits_df: DataFrame, templates: list[tuple[str, list[int]]], threshold: float
) -> DataFrame:
    """Return every (block, template) pair whose containment is at least ``threshold``."""
    spark = hits_df.sparkSession
    token_counts = dict(hits_df.groupBy("token").count().collect())
    template_tokens = {token for _, tokens in templates for token in tokens}
    rarest_first = sorted(
        template_tokens, key=lambda token: (token_counts.get(token, 0), token)
    )
    ranks = {token: rank for rank, token in enumerate(rarest_first)}
    rank_rows = [{"token": token, "rank": rank} for token, rank in ranks.items()]

    stride = math.ceil(1.25 * max((len(tokens) for _, tokens in templates), default=1))
    current_start = col("word") - col("word") % stride
    block_starts = array(current_start, greatest(current_start - stride, lit(0)))
    blocks_df = (
        hits_df.join(
            broadcast(create_literal_df(spark, rank_rows, "token int, rank int")),
            "token",
        )
        .withColumn("word", explode(block_starts))
        .groupBy("doc_key", "word")
        .agg(sort_array(collect_set("rank")).alias("block"))
    )

    # Prefix filter: a block that shares `min_overlap` tokens with a template must contain a token
    # from the template's rarest-first prefix.
    threshold_ratio = Fraction(threshold).limit_denominator()
    prefixes = []
    for label, tokens in templates:
        template = sorted({ranks[token] for token in tokens})
        min_overlap = math.ceil(threshold_ratio * len(template))
        entry = {"label": label, "template": template, "needed": min_overlap}
        prefixes += [
            entry | {"rank": rank}
            for rank in template[: len(template) - min_overlap + 1]
        ]
    prefix_index_df = create_literal_df(
        spark, prefixes, "label string, template array<int>, needed int, rank int"
    )

    length_filter = size("block") >= col("needed")
    positional_filter = size("block") - col("position") >= col("needed")
    overlap = array_intersect("block", "template")
    return (
        blocks_df.filter(
            size("block") >= min((entry["needed"] for entry in prefixes), default=1)
        )
        .select("*", posexplode("block").alias("position", "rank"))
        .join(broadcast(prefix_index_df), "rank")
        .filter(length_filter & positional_filter)
        # Emit each pair only at its rarest shared token to avoid duplicates.
        .filter((size(overlap) >= col("needed")) & (array_min(overlap) == col("rank")))
        .withColumn("containment", size(overlap) / size("template"))
        .select("doc_key", "word", "label", "containment")
    )
