"""Test corpus builders and brute-force reference helpers. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.runtime import create_small_df

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = "text_hash row node size kept count rank lines runs edit place weight host verdict _word _salt a.b".split()
CLASHING_COLUMNS += "word n position copy up depth total branch part said path band high words shard".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` rows and add ``CLASHING_COLUMNS``."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return with_clashing_columns(
        create_small_df(spark, padded_rows, "doc_id long, text string, source string")
    )


def make_conversations(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(conv_id, turn, role, text)`` rows and add ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        create_small_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def smallest_linked(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def index_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict indexed by ``key``, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
