"""Tests for the built-in corpus reports and the pipeline on the sample corpus."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from desklens.llm import plain_sql, queries
from desklens.llm.tasks import store
from tests.helpers import assert_frames_equal, run_sql
from tests.llm import test_bpe, test_licenses, test_packing, test_secrets, test_suffixes
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, make_corpus_df


@pytest.fixture(scope="module")
def rows(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    return list(zip(table["doc_id"], table["text"]))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def uses_python_workers(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search("Python|Pandas|Arrow|ExistingRDD", plan) is not None


@pytest.mark.parametrize(
    "name", ["exact_dedup", "substring_dedup", "minhash_dedup", "embedding_dedup"]
)
def test_report_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(getattr(plain_sql, name.upper()), sample_dir)
    assert_frames_equal(getattr(queries, name)(spark, sample_dir), expected)


def test_secret_scan(spark, small_dir, rows):
    report = queries.secret_scan(spark, small_dir)
    expected = Counter()
    for doc_id, text in rows:
        spans = test_secrets.reference_pattern_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected[
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(serialized_spans),
        ] += 1
    assert (
        collect_multiset(
            report, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
        )
        == expected
    )
    assert report.where("n_random > n_hex").isEmpty()
    assert not uses_python_workers(report)


def test_suffix_array_dedup(spark, small_dir, rows):
    expected = (
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in test_suffixes.brute_force(rows, 50)
    )
    assert collect_multiset(
        queries.suffix_array_dedup(spark, small_dir), "*"
    ) == Counter(expected)


def test_license_scan(spark, small_dir, rows):
    report = queries.license_scan(spark, small_dir)
    expected = Counter()
    for doc_id, text in rows:
        n_words, phrase_matches, notices = test_licenses.brute_force(text, 0.8)
        starts = [start for start, _ in phrase_matches] or [None]
        labels = (
            ",".join(sorted({hit[1] for hit in hits}))
            for hits in (phrase_matches, phrase_matches + notices)
        )
        score = (
            1.0
            if phrase_matches
            else max((containment for _, _, containment in notices), default=0.0)
        )
        expected[
            (
                doc_id,
                n_words,
                len(phrase_matches),
                starts[0],
                starts[-1],
                *labels,
                score,
            )
        ] += 1
    assert collect_multiset(report, "*") == expected
    assert not uses_python_workers(report)


def test_retrieval_packing(spark, small_dir, rows):
    encoded = test_packing.reference_token_ids(
        queries.PACKING_TOKENIZER, [text for _, text in rows]
    )
    ids_by_doc = {
        doc_id: np.array([*tokens, 1], "<u4")
        for (doc_id, _), tokens in zip(rows, encoded)
    }
    segments = queries.retrieval_packing(spark, small_dir).collect()
    for segment in segments:
        assert segment.doc_tokens == len(ids_by_doc[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(
            ids_by_doc[segment.doc_id][segment.start :][: segment.length]
        )
    total_tokens = sum(segment.length for segment in segments)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert (
        2048 * len({segment.sequence_id for segment in segments}) - total_tokens < 2048
    )


def test_bpe_round_trip(spark, small_dir, rows):
    encoded = (
        (doc_id, np.array(test_bpe.reference_encode(text), "<u4"), text)
        for doc_id, text in rows
    )
    expected = (
        (n, len(ids), sha256(ids.tobytes()), sha256(text)) for n, ids, text in encoded
    )
    assert collect_multiset(queries.bpe_round_trip(spark, small_dir), "*") == Counter(
        expected
    )


def test_language_id_on_held_out_documents(spark, sample_dir):
    report = queries.language_id(spark, sample_dir)
    predictions = report.join(
        queries.read_documents(spark, sample_dir).drop("text"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in range(20)]
    rows = [
        (n, "unseen", "xx") if is_held_out else (n, "a text", "en")
        for n, is_held_out in enumerate(held_out_mask)
    ]
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_multiset(queries.language_id(spark, str(tmp_path)), "lang_pred") == {
        ("en",): 20
    }


def test_pipeline_stages_filter_deduplicate_redact_and_pack(spark):
    rng = random.Random(1)
    words = [
        word for vocabulary in test_packing.TOPIC_VOCABULARIES for word in vocabulary
    ]
    text_a, text_b, text_c = (" ".join(rng.choices(words, k=300)) for _ in range(3))
    rows = [
        *[(1, text_a, "en"), (1, text_a, "en"), (2, text_a.replace(" ", "\n"), None)],
        *[
            (3, text_b, "en"),
            (4, f"{text_b} plum", "en"),
            (5, "совсем другой язык", None),
        ],
        # Dummy password, used only for this test.
        (6, f"{text_c} password=made-up", "en"),
        *[(None, "a lemon without an id", None), *EDGE_CASE_ROWS[:3]],
    ]
    docs, ids_per_stage = make_corpus_df(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, previous_docs = store(stage(spark, docs, "")), docs
        assert docs.dtypes == previous_docs.dtypes
        ids_per_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_per_stage == [
        [0, 1, 1, 2, 3, 4, 6],
        [0, 1, 3, 4, 6],
        [0, 1, 3, 6],
        [0, 1, 3, 6],
    ]
    redacted_text = f"{text_c} <SECRET>"
    assert collect_multiset(docs.where("doc_id = 6"), "text", "n_chars") == {
        (redacted_text, len(redacted_text)): 1
    }
    assert set(collect_multiset(corpus_pipeline.pack(spark, docs, ""), "doc_id")) == {
        (None,),
        (1,),
        (3,),
        (6,),
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_redaction_leaves_clean_documents_unchanged(spark):
    # Dummy password, used only for this test.
    rows = [
        (1, "clean", None),
        (2, "clean", 99),
        (3, None, 0),
        (4, "password=made-up-1", 18),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    redacted_df = corpus_pipeline.redact(spark, docs, "")
    assert redacted_df.dtypes == docs.dtypes
    assert sorted(map(tuple, redacted_df.collect())) == [*rows[:3], (4, "<SECRET>", 8)]
