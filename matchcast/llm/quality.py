"""Select documents that resemble a target corpus using importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one for the target corpus and one for the raw
corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the
log weights and taking the top k samples k documents without replacement, in proportion to their weights
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm import documents
from matchcast.llm.arrays import (
    WHITE_SPACE,
    from_bytes,
    splitmix64,
    slice_text_batches,
    to_bytes,
    token_hashes,
    translate,
)
from matchcast.llm.documents import DOC_KEY
from matchcast.operators.ordering import with_row_numbers
from matchcast.runtime import materialize, run_concurrently

BUCKETS = 1 << 14
# A bucket's observed ratio outweighs the prior once its expected feature count in the target reaches this value.
PRIOR_FEATURES = 300
# The default sample size is the number of documents whose mean log ratio per feature meets this threshold.
MIN_MEAN_LOG_RATIO = -0.03

_BLANK, _WORD, _MARK = range(3)
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if byte in WHITE_SPACE
        else _WORD if byte > 127 or chr(byte).isalnum() else _MARK
    )
    for byte in range(256)
)


def select_high_quality_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the texts of documents that have a row with ``quality`` 1 in ``labels``, for use as a target corpus."""
    high_quality_ids = labels.filter("quality = 1").select(F.col("doc_id").cast("long"))
    return documents.filter_by_ids(documents.texts(docs), high_quality_ids)


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, buckets: int = BUCKETS
) -> np.ndarray:
    """Estimate each bucket's log probability ratio of the ``target`` corpus to the ``raw`` corpus.

    Rare buckets are smoothed towards a common ratio, chosen so that the target model sums to 1. This keeps sampling
    noise in a small target from penalising clean text. An empty target returns zeros.
    """
    raw_counts, target_counts = run_concurrently(
        raw.sparkSession,
        lambda: _feature_counts(raw, buckets),
        lambda: _feature_counts(target, buckets),
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    smoothed_expected = raw_probs * target_counts.sum() + PRIOR_FEATURES
    prior = (1 - raw_probs @ (target_counts / smoothed_expected)) / (
        raw_probs @ (1 / smoothed_expected)
    )
    return np.log((target_counts + prior) / smoothed_expected)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return each document's key, ``log_weight``, ``rank`` after Gumbel noise, and a ``kept`` flag for the top ``k``.

    ``k`` defaults to the number of documents that meet ``MIN_MEAN_LOG_RATIO``, so sampling acts as a filter that
    retains clean text. Null or blank texts have a null weight and are never sampled. The noise is a hash of the
    key, so results are deterministic, and ties go to the smaller id. Duplicate rows appear once, rows without an id
    are dropped, and empty input returns no rows; see :mod:`.documents`.
    """
    schema = "doc_id long, text_hash int, features long, log_weight double"
    weights = materialize(
        documents.texts(docs)
        .mapInArrow(partial(_compute_log_weights, log_ratios), schema)
        .distinct()
    )
    if k is None:
        k = weights.filter(
            F.col("log_weight") >= F.col("features") * MIN_MEAN_LOG_RATIO
        ).count()
    uniform = (
        F.shiftrightunsigned(F.xxhash64(*DOC_KEY, F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    noisy = weights.withColumns(
        {"draw": F.col("log_weight") - F.log(-F.log(uniform)), "corpus": F.lit(0)}
    )
    ranked = with_row_numbers(
        noisy, ["corpus"], [F.desc_nulls_last("draw"), *DOC_KEY], "rank"
    )
    return ranked.selectExpr(
        *DOC_KEY,
        "log_weight",
        "rank",
        f"rank <= {k} AND log_weight IS NOT NULL AS kept",
    )


def drop_low_quality(
    docs: DataFrame, target: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Keep the rows of ``docs`` selected by :func:`resample`, using models fitted on ``docs`` and ``target``."""
    ranked = resample(docs, fit_log_ratios(docs, target), k, seed)
    return documents.without(
        docs, materialize(ranked.filter("NOT kept").select(*DOC_KEY))
    )


def _feature_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    texts = docs.select(documents.sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count, buckets), "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(buckets)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram.

    A token is a run of letters and digits, or of other symbols; case is preserved. A token equal to the previous
    one is replaced by a shared sentinel, since each such bigram alone is too rare to detect among hash collisions.
    """
    data, offsets = to_bytes(texts)
    byte_classes = translate(data, _BYTE_CLASSES)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _BLANK
    tokens = token_hashes(from_bytes(data, boundaries).filter(is_token))
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(boundaries[:-1][is_token].searchsorted(offsets))
    )

    is_same_text = text_indices[:-1] == text_indices[1:]
    tokens[1:][is_same_text & (tokens[:-1] == tokens[1:])] = 0
    bigrams = (splitmix64(tokens[:-1]) ^ tokens[1:])[is_same_text]
    features = np.concatenate([tokens, bigrams]) % np.uint64(buckets)
    return features.view(np.int64), np.concatenate(
        [text_indices, text_indices[1:][is_same_text]]
    )


def _count(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in slice_text_batches(batches):
        counts += np.bincount(_features(batch["text"], buckets)[0], minlength=buckets)
    yield pa.record_batch({"bucket": np.arange(buckets), "count": counts})


def _compute_log_weights(
    log_ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        features, text_indices = _features(batch["text"], len(log_ratios))
        counts = np.bincount(text_indices, minlength=len(batch))
        weights = pa.array(
            np.bincount(text_indices, log_ratios[features], len(batch)),
            pa.float64(),
            mask=counts == 0,
        )
        yield batch.select(DOC_KEY).append_column(
            "features", pa.array(counts)
        ).append_column("log_weight", weights)
