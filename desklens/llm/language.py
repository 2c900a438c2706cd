"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent n-grams of one to three characters, extracted from lowercased
words padded with a space on each side. The out-of-place distance sums the differences between each
n-gram's rank in the document profile and its rank in the language profile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, row_number

from desklens.llm.arrays import find_run_bounds
from desklens.llm.corpus import text_or_empty
from desklens.llm.tasks import Columns, map_batches, split_batch
from desklens.shipping import ship_library

UNDETERMINED = "und"
MAX_PROFILE_ENTRIES = 200_000

_SPACE = ord(" ")
_CODE_POINT_BITS = np.uint64(21)
_CHARACTERS_AT_ONCE = 2**17
_TRAINING_PORTION_BYTES = 8 * 1024**2


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram rank profiles for a set of languages.

    ``ranks[i, j]`` is the rank of ``ngrams[i]`` in ``languages[j]``, or ``2 * size`` if absent.
    """

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, which is 1 minus the normalized distance."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        ngram_indices = np.searchsorted(self.ngrams, profile) % len(self.ngrams)
        rank_diffs = np.abs(
            self.ranks[ngram_indices] - np.arange(len(profile))[:, None]
        )
        rank_diffs[self.ngrams[ngram_indices] != profile] = self.size
        distances = np.minimum(rank_diffs, self.size).sum(axis=0)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            self.size * len(profile)
        )

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Apply ``identify`` to a column, returning a struct of ``lang_pred`` and ``score``."""
        ship_library(spark)
        broadcast_profiles = spark.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            results = [
                broadcast_profiles.value.identify(text.as_py()) for text in texts
            ]
            return pa.array(
                results, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            )

        return predict(text)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams (code points packed into one integer) and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = _build_letter_mask()[code_points]
    code_points = np.where(is_letter, code_points, np.uint32(_SPACE))
    chunk_counts = []
    for start in range(0, len(code_points) - 1, _CHARACTERS_AT_ONCE):
        # Chunks overlap, so count each n-gram at its second character (a unigram at its only one).
        window = slice(start, start + _CHARACTERS_AT_ONCE + 2)
        chunk = code_points[window].astype(np.uint64)
        mask = is_letter[window]
        bigrams = (chunk[:-1] << _CODE_POINT_BITS) | chunk[1:]
        trigrams = (bigrams[:-1] << _CODE_POINT_BITS) | chunk[2:]
        candidates = (
            (chunk[1:], mask[1:]),
            (bigrams, mask[:-1] | mask[1:]),
            (trigrams, mask[1:-1]),
        )
        in_chunk = slice(_CHARACTERS_AT_ONCE)
        ngrams = np.sort(
            np.concatenate(
                [values[in_chunk][valid[in_chunk]] for values, valid in candidates]
            )
        )
        bounds = find_run_bounds(ngrams)
        chunk_counts.append((ngrams[bounds[:-1]].view(np.int64), np.diff(bounds)))
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def fit_language_profiles(docs_df: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Fit a profile for each non-null ``lang`` from the top ``size`` n-grams across its texts.

    Ties are broken by code point. Raises ``ValueError`` if the profiles exceed
    ``MAX_PROFILE_ENTRIES`` in total, which indicates that ``lang`` does not hold language labels.
    """

    def count_batch_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        for language in pc.unique(batch["lang"]):
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in split_batch(language_batch, "text", _TRAINING_PORTION_BYTES):
                ngrams, counts = count_ngrams(" ".join(chunk["text"].to_pylist()))
                yield {
                    "lang": pa.repeat(language, len(ngrams)),
                    "ngram": ngrams,
                    "count": counts,
                }

    labeled_df = docs_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    counts_df = map_batches(
        labeled_df, count_batch_ngrams, "lang string, ngram long, count long"
    )
    totals_df = counts_df.groupBy("lang", "ngram").agg(F.sum("count").alias("total"))
    # For sizes up to 1,000, Spark applies the window group limit in each task before the shuffle.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("total"), "ngram"))
    top_ngrams_df = totals_df.withColumn("place", rank).filter(col("place") <= size)
    entries = top_ngrams_df.limit(MAX_PROFILE_ENTRIES + 1).toArrow()
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"the profiles would have more than {MAX_PROFILE_ENTRIES} entries"
        )

    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(entries["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(ngrams), len(languages)), 2 * size, np.min_scalar_type(2 * size)
    )
    ranks[ngram_indices, language_indices] = entries["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_languages(docs_df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) per row, using only its full text.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the profiles are
    empty. Ties go to the language that sorts first. Rows are scored independently, so null and
    duplicate ids pass through. Empty input produces empty output.
    """
    prediction = profiles.prediction(docs_df.sparkSession, text_or_empty())
    return docs_df.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def filter_known_languages(
    docs_df: DataFrame, profiles: LanguageProfiles, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and scores at least ``min_score``.

    The default is below the scores of held-out clean texts, even single words, and above those of
    unknown scripts and of eight or more words of random letters. Shorter gibberish may pass. It
    was tuned on alphabetic languages with profiles of 1,000 n-grams; others may need retuning.

    If the profiles are empty, there is nothing to score against, so only texts without letters are
    dropped.
    """
    if not profiles.languages:
        return docs_df.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = profiles.prediction(docs_df.sparkSession, text_or_empty())
    return docs_df.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
