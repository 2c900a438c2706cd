"""Tests that the license scan's filtered join matches comparing every block with every template."""

from __future__ import annotations

import math
import random
import re
import sys
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase

import pytest

from desklens.llm.licenses import scan_licenses
from desklens.llm.notices import PHRASES, TEMPLATES
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, random_text


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(text, threshold):
    words = split(text)
    phrases = [(label, split(phrase)) for label, phrase in PHRASES]
    phrase_matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    templates = [
        (label, set(pairwise(split(template)))) for label, template in TEMPLATES
    ]
    stride = math.ceil(
        1.25 * max(len(split(template)) - 1 for _, template in TEMPLATES)
    )
    notices = set()
    for start in range(0, len(words), stride):
        block_bigrams = set(pairwise(words[start : start + 2 * stride + 1]))
        containment_scores = (
            (label, len(block_bigrams & bigrams) / len(bigrams))
            for label, bigrams in templates
        )
        notices |= {
            (start, label, score)
            for label, score in containment_scores
            if score >= threshold
        }
    return len(words), tuple(phrase_matches), tuple(sorted(notices))


def perturb_text(rng, text):
    words = [word if rng.random() < 0.93 else "x" for word in text.split()]
    return rng.choice([" ", "\n * ", "-"]).join(words)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_matches_brute_force_on_perturbed_notices_edge_cases_and_long_text(
    spark, threshold
):
    rng = random.Random(1)
    license_texts = [text for _, text in (*TEMPLATES, *PHRASES)]
    rows = [
        (
            doc_id,
            " ".join(
                f"{random_text(rng, rng.randrange(40))} {perturb_text(rng, text)}"
                for text in sampled
            ),
        )
        for doc_id in range(150)
        for sampled in [rng.sample(license_texts, 3)]
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *[(200, "CC cc BY by, ALL RIGHTS RESERVED")] * 2,
        (201, "É all rights reservedé; ALL RİGHTS RESERVED; General_Public_License"),
        (None, f"{random_text(rng, 100_000)} all rights reserved"),
    ]
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.phrases)),
            tuple(map(tuple, row.notices)),
        )
        for row in scan_licenses(make_corpus_df(spark, rows), threshold).collect()
    )
    assert actual == Counter(
        (doc_id, *brute_force(text, threshold)) for doc_id, text in rows
    )


def test_word_count_does_not_rescan_input_files(spark, tmp_path):
    notice = "All rights reserved: the MIT License"
    rows = [(1, None), (2, ""), (3, "?!"), (4, "one"), (5, "cc by")]
    rows += [(5, notice), (None, notice), (None, None)] * 2
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "texts"))
    docs = spark.read.parquet(str(tmp_path / "texts"))
    report = scan_licenses(docs)
    assert set(report.inputFiles()).isdisjoint(docs.inputFiles())
    actual = Counter(
        (row.doc_id, row.n_words, tuple(row.phrases), tuple(row.notices))
        for row in report.collect()
    )
    assert actual == Counter((doc_id, *brute_force(text, 0.8)) for doc_id, text in rows)


def test_word_delimiters_and_case_folding_are_ascii_only(spark):
    cased_chars = [
        char
        for char in map(chr, range(128, sys.maxunicode + 1))
        if char.lower() != char
    ]
    chars = [
        *map(chr, range(256)),
        *cased_chars,
        "\N{LINE SEPARATOR}",
        "\N{GRINNING FACE}",
    ]
    rows = [(doc_id, f"é X {char} 0") for doc_id, char in enumerate(chars)]
    phrases = [(letter, f"x {letter}") for letter in ascii_lowercase]
    report = (
        scan_licenses(make_corpus_df(spark, rows), phrases=phrases)
        .orderBy("doc_id")
        .collect()
    )
    for char, row in zip(chars, report, strict=True):
        assert row.n_words == 3 + len(split(char))
        assert row.phrases == (
            [(1, char.lower())] if char.isascii() and char.isalpha() else []
        )


def test_non_ascii_letters_in_phrases_are_case_sensitive(spark):
    rows = [(1, "TOUS DROITS RÉSERVÉS"), (2, "Tous Droits Réservés")]
    phrases = [("small", "droits réservés"), ("capital", "droits RÉSERVÉS")]
    report = scan_licenses(make_corpus_df(spark, rows), phrases=phrases).select(
        "doc_id", "phrases"
    )
    assert dict(report.collect()) == {1: [(1, "capital")], 2: [(1, "small")]}


def test_empty_input(spark):
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_corpus_df(spark, []), templates=[("mit", "MIT")])
