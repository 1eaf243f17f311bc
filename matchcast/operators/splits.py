"""Train/test splits, cross-validation folds and segments of labelled games.

Random assignments hash the game id, so they are deterministic across runs and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.operators.ordering import with_row_numbers
from matchcast.runtime import task_count

RANDOM_SEED = 42
FOLDS = 5
HOLDOUT_SEASONS = (2023, 2024)

# SQL predicate for each segment. There is one model for all games and one for each gender.
SEGMENTS = {"all": "true", "men": "is_men = 1", "women": "is_men = 0"}
GENDER_SEGMENTS = ("men", "women")


def get_segment_features(features: Sequence[str], segment: str) -> list[str]:
    """Return the features of a segment, dropping ``is_men`` from single-gender segments, where it is constant."""
    return [name for name in features if segment == "all" or name != "is_men"]


def in_seasons(seasons: Sequence[int]) -> Column:
    """Return a predicate matching rows in the given seasons."""
    return F.col("season").isin(*seasons)


def in_random_sample(fraction: float = 0.2, seed: int = RANDOM_SEED) -> Column:
    """Return a predicate matching a random ``fraction`` of the games."""
    return (
        F.pmod(F.xxhash64(F.lit(f"split {seed}"), "game_id"), F.lit(2**32))
        < fraction * 2**32
    )


def split(examples: DataFrame, is_holdout: Column) -> tuple[DataFrame, DataFrame]:
    """Split the examples into training and holdout sets."""
    return examples.filter(~is_holdout), examples.filter(is_holdout)


def with_split(examples: DataFrame, is_holdout: Column) -> DataFrame:
    """Add a ``split`` column: ``test`` for holdout rows, otherwise ``train``."""
    return examples.withColumn("split", F.when(is_holdout, "test").otherwise("train"))


def with_folds(
    examples: DataFrame, folds: int = FOLDS, seed: int = RANDOM_SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column, stratified by label and assigned round-robin in random order.

    Games are ordered by hash. The hash's leading bits define evenly sized buckets, a few per task,
    for parallel row numbering; the number of buckets does not affect the result.
    """
    bucket_bits = task_count(examples.sparkSession).bit_length() + 3
    bucketed = examples.selectExpr(
        "*", f"xxhash64('folds {int(seed)}', game_id) AS _draw"
    ).selectExpr("*", f"shiftright(_draw, {64 - bucket_bits}) AS _pile")
    numbered = with_row_numbers(
        bucketed, ["label"], ["_draw", "game_id"], "_card", slice_by="_pile"
    )
    return numbered.selectExpr(*examples.columns, f"int((_card - 1) % {folds}) AS fold")


def compute_fold_sizes(row_count: int, folds: int) -> list[int]:
    """Return the fold sizes that :func:`with_folds` produces for a label with ``row_count`` rows."""
    return [(row_count + folds - 1 - fold) // folds for fold in range(folds)]
