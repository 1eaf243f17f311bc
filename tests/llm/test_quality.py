"""Tests for importance resampling: accuracy on held-out labels and the sampling distribution."""

import re

import numpy as np
import pytest
import xxhash

from matchcast.llm import quality, queries
from matchcast.llm.arrays import splitmix64
from tests.llm.corpus import index_by_key, documents, random_text
from tests.tables import to_pandas


def test_resampling_separates_held_out_documents_by_quality(spark, medium_dir):
    docs, labels = (
        queries.read(spark, str(medium_dir), name) for name in ("documents", "labels")
    )
    ratios = quality.fit_log_ratios(
        docs, quality.select_high_quality_texts(docs, labels.where("doc_id % 3 > 0"))
    )
    held_out = to_pandas(
        quality.resample(docs, ratios).join(labels.where("doc_id % 3 = 0"), "doc_id")
    )
    keep_rate = held_out.groupby("quality").kept.mean()
    assert keep_rate[1] >= 0.95 and keep_rate[0] <= 0.2


def test_weights_equal_likelihood_ratios_and_determine_sampling(spark):
    raw = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'good', 'poor') AS text"
    )
    target = spark.range(200_000).selectExpr("if(id % 5 > 0, 'good', 'poor') AS text")
    actual = to_pandas(
        quality.resample(raw, quality.fit_log_ratios(raw, target, buckets=64), k=1000),
        "doc_id",
    )
    assert list(np.exp(actual.log_weight[:2])) == pytest.approx(
        [0.8 / 0.5, 0.2 / 0.5], rel=0.02
    )
    assert (
        sorted(actual["rank"]) == list(range(1, 40_001)) and actual.kept.sum() == 1000
    )
    assert actual.kept[::2].sum() == pytest.approx(800, abs=45)


def hashed_ngrams(text, n_buckets):
    tokens = re.findall(
        rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+", text.encode()
    )
    unigrams = [
        0 if token == prev else xxhash.xxh3_64_intdigest(token)
        for prev, token in zip([None, *tokens], tokens)
    ]
    bigrams = [
        left ^ right
        for left, right in zip(
            splitmix64(np.array(unigrams, np.uint64)).tolist(), unigrams[1:]
        )
    ]
    return np.bincount(
        [value % n_buckets for value in unigrams + bigrams], minlength=n_buckets
    )


def test_weights_match_per_document_ngram_reference(spark, monkeypatch):
    monkeypatch.setattr(quality, "PRIOR_FEATURES", 0)
    texts = [
        f"{random_text(seed % 9, 20 + seed)}, A1?! so so so\n{random_text(seed, seed % 4)}"
        for seed in range(60)
    ]
    counts = np.array([hashed_ngrams(text, 32) for text in texts])
    raw = counts.sum(axis=0) + 1
    target = counts[:25].sum(axis=0)
    docs = documents(spark, enumerate(texts))
    actual = to_pandas(
        quality.resample(
            docs, quality.fit_log_ratios(docs, docs.where("doc_id < 25"), 32)
        ),
        "doc_id",
    )
    assert list(actual.log_weight) == pytest.approx(
        counts @ np.log(target / target.sum() / (raw / raw.sum()))
    )


def test_resampling_handles_edge_case_rows_and_is_deterministic(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, random_text(1, 50_000)),
        (5, "same"),
        (6, "same"),
        (6, "same"),
        (None, "x"),
    ]
    docs = documents(spark, rows)
    ratios = quality.fit_log_ratios(docs, docs.limit(0))
    assert ratios == pytest.approx(0, abs=1e-9)
    actual = index_by_key(quality.resample(docs, ratios))
    assert {doc_id: row.kept for doc_id, row in actual.items()} == {
        doc_id: doc_id > 3 for doc_id in range(1, 7)
    }
    assert actual[1].log_weight is None
    assert index_by_key(quality.resample(docs.repartition(3), ratios)) == actual
