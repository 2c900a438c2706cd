"""Five-stage pipeline that converts a raw corpus into packed training sequences.

Each stage takes the session, the previous stage's output, and the landing directory. All stages
except the last preserve the input columns. The first stage drops null and empty texts and the
second drops duplicate rows; other nulls pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from desklens.llm import exact, language, minhash, packing, secrets
from desklens.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_documents,
    resolve_tokenizer_path,
)
from desklens.llm.tasks import store
from desklens.session import get_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return language.filter_known_languages(docs, language.fit_language_profiles(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest id."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each MinHash cluster (5-word shingles, threshold 0.8)."""
    return minhash.drop_near_duplicates(
        docs, minhash.MinHash(shingle_words=5, threshold=0.8)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for texts that contain it."""
    is_redacted = col("text").contains(secrets.PLACEHOLDER)
    n_chars = when(is_redacted, length("text")).otherwise(col("n_chars"))
    return secrets.redact_secrets(docs).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into 2,048-token sequences."""
    return packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("minhash_dedup", drop_near_copies),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(get_session("desklens corpus"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
