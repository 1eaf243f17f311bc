"""Exact deduplication using composable polynomial fingerprints.

A text's fingerprint is the polynomial whose coefficients are its bytes, evaluated at 256 modulo a prime.
A chunk at byte offset ``n`` contributes its own fingerprint times ``256 ** n``, so the chunks of a long text
are hashed in separate tasks and summed. Fingerprints only identify candidate groups: every member is compared
with its group's leader chunk by chunk, and those that differ (hash collisions) are regrouped separately.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm import documents
from matchcast.llm.documents import DOC_KEY
from matchcast.llm.groups import lookup, with_group_totals
from matchcast.runtime import materialize, union_all

CHUNK_BYTES = 1 << 16
# A safe prime, so that the powers of 256 do not repeat within any text.
MODULUS = 2**62 - 10565

Normaliser = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def exact_copies(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MODULUS,
) -> DataFrame:
    """Group documents by normalised text and return each document's key, ``keep_id``, ``group_size`` and ``kept``.

    Each group keeps the document with the most code points in its original text, breaking ties by smallest ID.
    Null, empty and blank texts form one group. Duplicate rows are counted and returned once, and rows with a
    null ID are dropped; see :mod:`.documents`. Empty input returns no rows.
    The result does not depend on ``chunk_bytes`` or ``modulus``.
    """
    leader = F.min(F.struct((-F.col("code_points")).alias("brevity"), *DOC_KEY))
    pending = materialize(compute_fingerprints(docs, normalise, chunk_bytes, modulus))
    resolved = []
    while not resolved or not pending.isEmpty():
        candidates = materialize(
            with_group_totals(
                pending, ["length", "fingerprint"], leader=leader, size=F.count("*")
            )
        )
        collisions = materialize(
            _find_hash_collisions(
                docs, candidates.filter("size > 1"), normalise, chunk_bytes
            )
        )
        if collisions.isEmpty():
            resolved.append(candidates)
            break
        verified = materialize(
            candidates.join(collisions, DOC_KEY, "left_anti").drop("size")
        )
        resolved.append(
            with_group_totals(verified, ["length", "fingerprint"], size=F.count("*"))
        )
        pending = materialize(pending.join(collisions, DOC_KEY, "left_semi"))
    kept_expr = "doc_id = leader.doc_id AND text_hash = leader.text_hash AS kept"
    return union_all(resolved).selectExpr(
        *DOC_KEY, "leader.doc_id AS keep_id", "size AS group_size", kept_expr
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row that :func:`exact_copies` selects for each distinct text."""
    return documents.without(
        docs, exact_copies(docs, normalise).filter("NOT kept").select(*DOC_KEY)
    )


def compute_fingerprints(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MODULUS,
) -> DataFrame:
    """Return each document's key, ``code_points``, and the ``length`` and ``fingerprint`` of its normalised bytes."""

    @F.arrow_udf("long")
    def hash_chunks(chunks: pa.Array, starts: pa.Array) -> pa.Array:
        values = (int.from_bytes(chunk.as_py(), "little") % modulus for chunk in chunks)
        shifts = (pow(256, start, modulus) for start in starts.to_pylist())
        return pa.array(
            [value * shift % modulus for value, shift in zip(values, shifts)],
            pa.int64(),
        )

    texts = documents.texts(docs).withColumn("code_points", F.length("text"))
    is_long = F.octet_length("text") > chunk_bytes
    short_doc_hashes = _normalise_to_bytes(texts.filter(~is_long), normalise).select(
        *DOC_KEY,
        "code_points",
        F.expr("bigint(length(bytes)) AS length"),
        hash_chunks("bytes", F.lit(0)).alias("fingerprint"),
    )
    # distinct() drops the chunks of duplicate rows, and its shuffle also distributes a text's chunks across tasks.
    chunks = _explode_chunks(
        _normalise_to_bytes(texts.filter(is_long), normalise), chunk_bytes
    ).distinct()
    chunk_hashes = chunks.select(
        "*", hash_chunks("chunk", "start").cast("decimal(28, 0)").alias("share")
    )
    long_doc_hashes = chunk_hashes.groupBy(*DOC_KEY, "code_points").agg(
        F.sum(F.length("chunk")).alias("length"),
        (F.sum("share") % modulus).cast("long").alias("fingerprint"),
    )
    return short_doc_hashes.distinct().unionByName(long_doc_hashes)


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, normalise: Normaliser, chunk_bytes: int
) -> DataFrame:
    """Return the keys of documents that differ from their group's leader. The join streams one chunk pair at a time."""
    texts = documents.join_texts(
        docs, candidates.select(*DOC_KEY, "length", "fingerprint", "leader")
    )
    is_leader = F.expr("doc_id = leader.doc_id AND text_hash = leader.text_hash")
    chunks = materialize(
        _explode_chunks(_normalise_to_bytes(texts, normalise), chunk_bytes)
    )
    join_keys = ["length", "fingerprint", "start"]
    leader_chunks = chunks.filter(is_leader).selectExpr(*join_keys, "chunk AS expected")
    return (
        lookup(chunks.filter(~is_leader), leader_chunks, join_keys)
        .filter("chunk != expected")
        .select(*DOC_KEY)
    )


def _normalise_to_bytes(texts: DataFrame, normalise: Normaliser) -> DataFrame:
    return texts.withColumn("bytes", normalise(F.col("text")).cast("binary")).drop(
        "text"
    )


def _explode_chunks(df: DataFrame, size: int) -> DataFrame:
    """Explode ``bytes`` into one row per ``chunk`` with its ``start`` offset. An empty text yields one empty chunk."""
    starts = f"sequence(0, greatest(length(bytes) - 1, 0), {size})"
    chunks = f"inline(transform({starts}, n -> struct(n AS start, substring(bytes, n + 1, {size}) AS chunk)))"
    return df.selectExpr("*", chunks).drop("bytes")
