"""Tests for rank-order language profiles against a pure-Python n-gram counting reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby
from string import ascii_lowercase

import pytest

from desklens.llm import language
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, make_corpus_df

LABELLED = [
    (1, "The weather is rather nice, and they think that this is the thing.", "en"),
    (2, "With their other brother they went through the north.", "en"),
    (3, "Die Straße ist schön, und ich möchte nicht über die Brücke gehen.", "de"),
    (4, "Sie schreiben sich einen Brief, der nicht richtig ist.", "de"),
    (5, None, "fr"),
]


def reference_ngram_counts(text):
    counts = Counter()
    for is_word, letters in groupby((text or "").lower(), str.isalpha):
        word = f" {''.join(letters)} " if is_word else ""
        counts.update(
            word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
        )
    del counts[" "]
    return counts


def reference_profile(text, size):
    counts = reference_ngram_counts(text)
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_prediction(text, size):
    doc_profile = reference_profile(text, size)
    distances = {}
    for lang in ("de", "en"):
        lang_profile = reference_profile(
            " ".join(row[1] for row in LABELLED if row[2] == lang), size
        )
        rank_diffs = (
            abs(lang_profile.index(g) - rank) if g in lang_profile else size
            for rank, g in enumerate(doc_profile)
        )
        distances[lang] = sum(rank_diffs)
    nearest = min(distances, key=distances.get)
    return (
        (nearest, 1 - distances[nearest] / (size * len(doc_profile)))
        if doc_profile
        else ("und", 0.0)
    )


def test_predictions_match_reference_on_edge_cases(spark):
    rows = [
        *LABELLED,
        *EDGE_CASE_ROWS,
        (6, "123 !?"),
        (7, "они"),
        (8, "the other thing " * 40_000),
    ]
    docs = make_corpus_df(spark, rows)
    predictions_df = language.identify_languages(
        docs, language.fit_language_profiles(docs, size=50)
    )
    expected = Counter((row[0], *reference_prediction(row[1], 50)) for row in rows)
    assert collect_multiset(predictions_df, "doc_id", "lang_pred", "score") == expected


@pytest.mark.parametrize("length", [0, 1, 2**17 - 2, 2**17 - 1, 2**17, 300_000])
def test_counts_all_ngrams_in_long_texts(length):
    text = "".join(random.Random(length).choices("abÉ𐐀 .", k=length))
    expected = reference_ngram_counts(text)
    sorted_ngrams = sorted(expected, key=lambda ngram: (len(ngram), ngram))
    assert language.count_ngrams(text)[1].tolist() == [
        expected[ngram] for ngram in sorted_ngrams
    ]


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark):
    docs = make_corpus_df(
        spark,
        [*LABELLED, (6, "123"), (7, "совсем другой язык"), (None, "the other one")],
    )
    filtered_df = language.filter_known_languages(
        docs, language.fit_language_profiles(docs)
    )
    assert filtered_df.schema == docs.schema
    assert collect_multiset(filtered_df, "doc_id") == Counter(
        [(1,), (2,), (3,), (4,), (None,)]
    )


def test_filter_keeps_held_out_texts_of_any_length_and_drops_gibberish(
    spark, sample_dir
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    profiles = language.fit_language_profiles(docs.filter("doc_id % 4 != 0"))
    held_out = [row.text for row in docs.filter("doc_id % 4 = 0").collect()]
    prefixes = [
        " ".join(text.split()[:n_words])
        for text in held_out
        for n_words in (1, 2, 3, 8)
    ]
    clean_texts = [text for text in held_out + prefixes if any(map(str.isalpha, text))]
    # The gibberish is synthetic test data.
    rng = random.Random(1)
    gibberish = [
        " ".join(
            "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
            for _ in range(n_words)
        )
        for n_words in (8, 20, 200, 1000) * 10
    ]
    filtered_df = language.filter_known_languages(
        make_corpus_df(spark, list(enumerate(clean_texts + gibberish))), profiles
    )
    assert collect_multiset(filtered_df, "text") == Counter(
        (text,) for text in clean_texts
    )


def test_unlabelled_corpus_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = make_corpus_df(spark, [(1, "some words"), (2, "42")])
    profiles = language.fit_language_profiles(docs)
    assert collect_multiset(
        language.identify_languages(docs, profiles), "lang_pred"
    ) == {("und",): 2}
    assert collect_multiset(
        language.filter_known_languages(docs, profiles), "doc_id"
    ) == {(1,): 1}


def test_empty_input(spark):
    docs = make_corpus_df(spark, [])
    assert (
        language.identify_languages(docs, language.fit_language_profiles(docs)).count()
        == 0
    )


def test_rejects_profiles_exceeding_max_entries(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_PROFILE_ENTRIES", 10)
    with pytest.raises(ValueError, match="entries"):
        language.fit_language_profiles(make_corpus_df(spark, LABELLED))
