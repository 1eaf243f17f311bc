"""Conversation schema and turn ordering, with skew handling for very large conversations.

Operators read only ``conv_id``, ``turn``, ``role`` and ``text``, and handle edge cases consistently:

- A null role or text is treated as an empty string. Texts are never truncated.
- Every row is a turn, so duplicate rows count as separate turns. Rows with a null ``conv_id`` are ignored.
- Turns are ordered by ``turn`` (nulls first), then role, then text. Turn numbers may be negative or have gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.documents import split_by_ids, sanitize_text
from matchcast.llm.groups import detect_skewed_groups
from matchcast.operators.ordering import running_totals, with_window_totals
from matchcast.runtime import materialize


def number_turns(conversations: DataFrame) -> DataFrame:
    """Return the four conversation columns with ``turn`` renumbered consecutively from 1. This shuffles the texts."""
    turns_df = _clean_turns(conversations).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    numbered_df = with_positions(turns_df, ["turn", "role", "text", "copy"])
    return numbered_df.selectExpr("conv_id", "position AS turn", "role", "text")


def deduplicate_turns(conversations: DataFrame) -> DataFrame:
    """Return the four columns, renumbering and shuffling only conversations with a null or duplicate ``turn``."""
    turns_df = _clean_turns(conversations)
    ambiguous_ids_df = materialize(
        turns_df.groupBy("conv_id", "turn")
        .count()
        .filter("count > 1 OR turn IS NULL")
        .select("conv_id")
    )
    if ambiguous_ids_df.isEmpty():
        return turns_df
    ambiguous_df, valid_df = split_by_ids(turns_df, ambiguous_ids_df, "conv_id")
    return materialize(number_turns(ambiguous_df)).unionByName(valid_df)


def with_positions(df: DataFrame, order_cols: Sequence[str] = ("turn",)) -> DataFrame:
    """Add each row's 1-based ``position`` within its conversation."""
    counts_df = with_running_totals(
        df.withColumn("_rows", F.lit(1)), order_cols, ["_rows"]
    )
    return counts_df.selectExpr(*df.columns, "_rows_before + 1 AS position")


def with_running_totals(
    df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_before`` and ``<col>_total`` sums per conversation. Skewed conversations are summed in slices."""
    regular_df, skewed_df = detect_skewed_groups(df, ["conv_id"]).split()
    totals_df = with_window_totals(regular_df, ["conv_id"], order_cols, value_cols)
    return (
        totals_df
        if skewed_df is None
        else totals_df.unionByName(
            running_totals(skewed_df, ["conv_id"], order_cols, value_cols)
        )
    )


def _clean_turns(conversations: DataFrame) -> DataFrame:
    numeric_cols = [
        F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")
    ]
    text_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    return conversations.select(*numeric_cols, *text_cols).filter("conv_id IS NOT NULL")
