"""Generate a league's possible matchups and compute head-to-head statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions import named_exprs
from matchcast.functions.matchup_ids import matchup_id
from matchcast.operators.games import (
    LAST_REGULAR_DAY,
    PAIR_KEYS,
    rename_for_side,
    with_canonical_matchup,
)
from matchcast.runtime import task_count

FORECAST_YEAR = 2025
DIVISION_KEYS = ["league_id", "gender"]

# Approximate number of teams per salt bucket. Each bucket is joined against its whole division.
TEAMS_PER_BUCKET = 16

# Head-to-head defaults for teams that have never played each other.
HEAD_TO_HEAD_DEFAULTS = {
    "h2h_games": 0,
    "h2h_win_pct": 0.5,
    "h2h_margin": 0.0,
    "h2h_day_gap": 999,
    "h2h_last_winner": 0,
}


def generate_league_pairs(
    teams: DataFrame,
    teams_per_bucket: int = TEAMS_PER_BUCKET,
    known: DataFrame | None = None,
) -> DataFrame:
    """Generate every unique matchup within a league and gender, with the lower id as team 1.

    The full set of pairs is required, since each needs a forecast. Other columns of ``teams`` are passed
    through as ``team1_*`` and ``team2_*``, so join team attributes first to avoid shuffling the pairs.
    Each division is salted into buckets (``stripe``) in proportion to its size, which spreads
    a large division across many tasks.

    ``known`` must be unique on ``PAIR_KEYS``. Its other columns are also passed through, and are null for unmatched pairs.
    """
    bucket_counts = teams.groupBy(*DIVISION_KEYS).agg(
        *named_exprs(stripes=f"ceil(count(*) / {teams_per_bucket})")
    )
    teams_with_counts = teams.join(bucket_counts, DIVISION_KEYS)
    join_keys = [*DIVISION_KEYS, "stripe"]
    num_partitions = task_count(teams.sparkSession)
    left = teams_with_counts.selectExpr(
        *teams.columns, "pmod(xxhash64(team_id), stripes) AS stripe"
    )
    right = teams_with_counts.selectExpr(
        *teams.columns, "explode(sequence(0L, stripes - 1)) AS stripe"
    )
    left = rename_for_side(left, "team1", join_keys)
    right = rename_for_side(right, "team2", join_keys)
    pair_cols = (
        []
        if known is None
        else [name for name in known.columns if name not in PAIR_KEYS]
    )
    if pair_cols:
        # Attach a small map to each replicated team row, holding the ``known`` values for its opponents in that bucket.
        map_expr = f"map_from_entries(collect_list(struct(team1_id, struct({', '.join(pair_cols)}))))"
        bucketed_pairs = known.join(
            left.select(*join_keys, "team1_id").distinct().hint("merge"), "team1_id"
        )
        opponent_maps = bucketed_pairs.groupBy(*join_keys, "team2_id").agg(
            *named_exprs(_known=map_expr)
        )
        right = right.join(opponent_maps, [*join_keys, "team2_id"], "left")
    pairs = (
        left.repartition(num_partitions, *join_keys)
        .join(right, join_keys)
        .filter("team1_id < team2_id")
    )
    lookup_exprs = [
        f"try_element_at(_known, team1_id).{name} AS {name}" for name in pair_cols
    ]
    return pairs.selectExpr("*", *lookup_exprs).drop("stripe", "_known")


def with_matchup_id(pairs: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Add each pair's ``matchup_id`` for the given year."""
    return pairs.withColumn("matchup_id", matchup_id(F.lit(year)))


def with_head_to_head(
    pairs: DataFrame, results: DataFrame, chronological: bool = False
) -> DataFrame:
    """Add each pair's ``h2h_*`` statistics, computed across all leagues and seasons.

    The last game is the one played latest within its season, or the most recent overall if ``chronological`` is set.
    """
    history = compute_head_to_head(results, chronological)
    return (
        pairs.join(history, PAIR_KEYS, "left")
        .fillna(HEAD_TO_HEAD_DEFAULTS)
        .select(*pairs.columns, *HEAD_TO_HEAD_DEFAULTS)
    )


def compute_head_to_head(results: DataFrame, chronological: bool = False) -> DataFrame:
    """Compute the ``h2h_*`` statistics for every pair with at least one game."""
    agg_exprs = {
        name: f"{agg_func}({expr})"
        for name, (agg_func, expr) in build_head_to_head_aggs(chronological).items()
    }
    history = summarise_head_to_head(
        with_canonical_matchup(results)
        .groupBy(*PAIR_KEYS)
        .agg(*named_exprs(**agg_exprs)),
        chronological,
    )
    return history.select(*PAIR_KEYS, *HEAD_TO_HEAD_DEFAULTS)


def build_head_to_head_aggs(chronological: bool = False) -> dict[str, tuple[str, str]]:
    """Map each input column of :func:`summarise_head_to_head` to its aggregate function and expression over labelled games."""
    primary_col, secondary_col = (
        ("season", "day_num") if chronological else ("day_num", "season")
    )
    # Pack both columns into one bigint so that Spark can use hash aggregation instead of sorting all games.
    sort_key = f"shiftleft(bigint({primary_col}), 32) + ({secondary_col} + {2**31})"
    return {
        "h2h_games": ("sum", "1"),
        "wins": ("sum", "label"),
        "lead": ("sum", "(2 * label - 1) * (bigint(w_score) - l_score)"),
        "last": ("max", sort_key),
        "last_lost": ("max", f"if(label = 0, {sort_key}, NULL)"),
    }


def summarise_head_to_head(totals: DataFrame, chronological: bool = False) -> DataFrame:
    """Add the remaining ``h2h_*`` columns to the :func:`build_head_to_head_aggs` totals of pairs with at least one game."""
    last_day = (
        f"(last & {2**32 - 1}) - {2**31}" if chronological else "shiftright(last, 32)"
    )
    return totals.selectExpr(
        "*",
        "wins / h2h_games AS h2h_win_pct",
        "lead / h2h_games AS h2h_margin",
        f"{LAST_REGULAR_DAY} - int({last_day}) AS h2h_day_gap",
        "if(last_lost = last, -1, 1) AS h2h_last_winner",
    )
