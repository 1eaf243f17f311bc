"""Skew-aware group aggregates and lookup joins.

Both scan their input more than once, so it should be materialized or cheap to recompute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.operators.skew import SizedGroups
from matchcast.runtime import task_count

# Below this group size, skew handling costs more than it saves.
MIN_SKEWED_ROWS = 200


def detect_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> SizedGroups:
    """Return the rows with groups marked as skewed if they exceed the average row count per task."""
    row_count = rows.count()
    if row_count <= MIN_SKEWED_ROWS:
        return SizedGroups(rows, list(keys), {})
    return SizedGroups.measure(
        rows, keys, max(MIN_SKEWED_ROWS, row_count // task_count(rows.sparkSession))
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, salting skewed keys."""
    return detect_skewed_groups(rows, keys).lookup(table, how)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Grouping keys must be non-null.

    Non-skewed groups use a window function, with a single shuffle. Rows of skewed groups are not shuffled: their
    totals are computed by partial aggregation and broadcast, one row per group in the bounded list of skewed groups.
    """
    non_skewed, skewed = detect_skewed_groups(rows, keys).split()
    window = Window.partitionBy(*keys)
    result = non_skewed.select(
        "*", *[agg.over(window).alias(name) for name, agg in aggregates.items()]
    )
    if skewed is None:
        return result
    totals = skewed.groupBy(*keys).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return result.unionByName(skewed.join(F.broadcast(totals), list(keys)))
