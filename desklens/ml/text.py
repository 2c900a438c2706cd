"""Unigram and bigram TF-IDF features for the first customer comment."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    NGram,
    Normalizer,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    asc,
    col,
    concat,
    count_if,
    desc,
    from_json,
    inline,
    lit,
    posexplode,
    unwrap_udt,
)

from desklens.operators.bounded import collect_bounded, create_literal_df
from desklens.sources.scratch import materialize

# A token is a run of two or more Unicode letters, numbers or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Sentinel that tokenisation never produces. Used to count documents and to pad an empty vocabulary.
_PLACEHOLDER_TERM = ""
_TERM_STAGE_COUNT = 4


@dataclass(frozen=True)
class VocabularyConfig:
    """Keep the ``size`` most frequent terms that appear in at least ``min_documents`` comments."""

    size: int
    min_documents: int = 1


class Term(NamedTuple):
    """A vocabulary unigram or bigram, with its counts and smoothed IDF."""

    term: str
    rank: int
    term_count: int
    document_count: int
    idf: float


def collect_stop_words(stop_words_df: DataFrame) -> list[str]:
    """Collect the stop word table into a sorted list to embed in a model."""
    return sorted(
        row.word for row in collect_bounded(stop_words_df.dropna(), "stop words")
    )


def with_terms(examples: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``tokens`` (lowercased, stop words removed), ``bigrams`` and ``all_terms`` (both)."""
    return PipelineModel(_build_term_stages(stop_words)).transform(examples)


def materialize_terms(examples: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Materialise the examples with ``all_terms`` to avoid tokenising on every training pass."""
    return materialize(
        with_terms(examples, stop_words).select(*examples.columns, "all_terms")
    )


def apply_stages(stages: Sequence[Transformer], df: DataFrame) -> DataFrame:
    """Apply stages that begin with ``TfIdf.stages``; skip tokenisation if ``all_terms`` exists."""
    start_index = _TERM_STAGE_COUNT if "all_terms" in df.columns else 0
    return PipelineModel(list(stages[start_index:])).transform(df)


def select_vocabulary(documents_df: DataFrame, config: VocabularyConfig) -> list[Term]:
    """Select the vocabulary from ``all_terms``, ordered by descending frequency.

    Term, document and total document counts take one pass and one partially aggregated shuffle.
    Each document emits its distinct terms, all of its terms, and a sentinel that counts documents.
    Ties are broken lexicographically, whereas ``CountVectorizer`` breaks them arbitrarily.
    """
    distinct_terms = array_append(array_distinct("all_terms"), _PLACEHOLDER_TERM)
    exploded_df = documents_df.select(
        "all_terms", distinct_terms.alias("distinct_terms")
    ).select(
        F.size("distinct_terms").alias("distinct_count"),
        posexplode(concat("distinct_terms", "all_terms")).alias("position", "term"),
    )
    in_distinct_list = col("position") < col("distinct_count")
    is_sentinel = col("term") == _PLACEHOLDER_TERM
    sort_keys = [is_sentinel.desc(), desc("term_count"), asc("term")]
    top_terms_df = (
        exploded_df.groupBy("term")
        .agg(
            count_if(~in_distinct_list).alias("term_count"),
            count_if(in_distinct_list).alias("document_count"),
        )
        .filter(col("document_count") >= config.min_documents)
        .orderBy(*sort_keys)
        .limit(config.size + 1)
    )
    counts = {
        term: (term_freq, doc_freq)
        for term, term_freq, doc_freq in top_terms_df.collect()
    }
    _, num_docs = counts.pop(_PLACEHOLDER_TERM, (0, 0))
    return [
        Term(
            term,
            rank,
            term_freq,
            doc_freq,
            math.log((1 + num_docs) / (1 + doc_freq)) + 1,
        )
        for rank, (term, (term_freq, doc_freq)) in enumerate(counts.items(), start=1)
    ]


def vocabulary_table(documents_df: DataFrame, config: VocabularyConfig) -> DataFrame:
    """Return the result of ``select_vocabulary`` as a DataFrame."""
    schema = (
        "term string, rank int, term_count bigint, document_count bigint, idf double"
    )
    return create_literal_df(
        documents_df.sparkSession, select_vocabulary(documents_df, config), schema
    )


@dataclass(frozen=True)
class TfIdf:
    """A fitted TF-IDF vectoriser. ``terms`` is sorted by code point and sets the feature order."""

    stop_words: Sequence[str]
    terms: Sequence[str]
    idf: Sequence[float]

    @classmethod
    def fit(
        cls, examples: DataFrame, stop_words: Sequence[str], config: VocabularyConfig
    ) -> TfIdf:
        """Fit the vocabulary and IDF weights on the comments in ``examples``."""
        rows = sorted(
            select_vocabulary(
                apply_stages(_build_term_stages(stop_words), examples), config
            )
        )
        return cls(stop_words, [row.term for row in rows], [row.idf for row in rows])

    def stages(self) -> list[Transformer]:
        """Build the stages that map ``first_comment`` to sparse ``counts`` and ``tfidf`` vectors.

        No stage requires a shuffle. IDF is applied with ``ElementwiseProduct`` because MLlib's
        ``IDF`` omits the +1 that gives a non-zero weight to terms found in every comment.
        """
        terms = list(self.terms) or [_PLACEHOLDER_TERM]
        idf = list(self.idf) or [1.0]
        return [
            *_build_term_stages(self.stop_words),
            CountVectorizerModel.from_vocabulary(terms, "all_terms", "counts"),
            ElementwiseProduct(
                scalingVec=Vectors.dense(idf), inputCol="counts", outputCol="raw"
            ),
            Normalizer(p=2.0, inputCol="raw", outputCol="tfidf"),
        ]

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add the ``counts`` and ``tfidf`` vectors."""
        return apply_stages(self.stages(), examples)

    def spell_out(self, features_df: DataFrame) -> DataFrame:
        """Unpack the sparse vectors into parallel ``terms``, ``term_counts`` and ``weights``."""
        vocabulary = from_json(lit(json.dumps(list(self.terms))), "array<string>")
        counts = unwrap_udt("counts")
        weights = unwrap_udt("tfidf")
        return features_df.withColumns(
            {
                "terms": F.transform(
                    counts["indices"], lambda index: vocabulary[index]
                ),
                "term_counts": counts["values"].cast("array<bigint>"),
                "weights": weights["values"],
            }
        )

    def weights(self, examples: DataFrame) -> DataFrame:
        """Return one row per ticket and vocabulary term in its comment, with count and weight."""
        entries = arrays_zip("terms", "term_counts", "weights")
        return self.spell_out(self.transform(examples)).select(
            "ticket_id", inline(entries).alias("term", "term_count", "weight")
        )


def _build_term_stages(stop_words: Sequence[str]) -> list[Transformer]:
    return [
        RegexTokenizer(
            pattern=WORD_PATTERN,
            gaps=False,
            inputCol="first_comment",
            outputCol="words",
        ),
        StopWordsRemover(
            stopWords=list(stop_words),
            caseSensitive=True,
            locale="en_US",
            inputCol="words",
            outputCol="tokens",
        ),
        NGram(n=2, inputCol="tokens", outputCol="bigrams"),
        SQLTransformer(
            statement="SELECT *, concat(tokens, bigrams) AS all_terms FROM __THIS__"
        ),
    ]
