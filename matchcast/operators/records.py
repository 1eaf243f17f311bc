"""Season statistics that do not depend on the order of games.

Each is a single aggregation. Partial aggregation reduces even a skewed team key to one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchcast.functions import double, named_exprs
from matchcast.operators.games import (
    TEAM_SEASON_KEYS,
    explode_sides,
    team_games,
    with_points,
)
from matchcast.sources.schemas import BOX_COLUMNS

# Assumed possessions per team per game when there is no box score.
POSSESSIONS = 35

# Maps each venue name to its code.
VENUES = {"home": "H", "away": "A", "neutral": "N"}

PER_GAME_EXPRS = {
    "win_pct": "wins / games",
    "ppg": "points_for / games",
    "opp_ppg": "points_against / games",
    "margin_pg": "(points_for - points_against) / games",
}


def build_record_aggs(weight: str = "1L") -> dict[str, str]:
    """Build the aggregate expressions for a team's record, weighting each team-game row by ``weight``."""
    return {
        "games": f"sum({weight})",
        "wins": f"sum({weight} * win)",
        "losses": f"sum({weight}) - sum({weight} * win)",
        "points_for": f"sum({weight} * points_for)",
        "points_against": f"sum({weight} * points_against)",
    }


def build_season_aggs(weight: str = "1L") -> dict[str, str]:
    """Extend :func:`build_record_aggs` with games and wins per venue and the sum of squared margins."""
    margin = "(double(points_for) - points_against)"
    aggs = {
        **build_record_aggs(weight),
        "margin_squares": f"sum({weight} * {margin} * {margin})",
    }
    for venue, code in VENUES.items():
        aggs[f"{venue}_games"] = f"sum(if(venue = '{code}', {weight}, 0))"
        aggs[f"{venue}_wins"] = f"sum(if(venue = '{code}', {weight} * win, 0))"
    return aggs


def with_rates(totals: DataFrame, possessions: float = POSSESSIONS) -> DataFrame:
    """Add per-game means, margin stddev, win rates by venue and efficiencies to :func:`build_season_aggs` totals."""
    rates = totals.selectExpr(
        "* EXCEPT (margin_squares)",
        "points_for - points_against AS margin_total",
        "sqrt(greatest(0D, games * margin_squares - pow(points_for - points_against, 2))) / games AS margin_std",
        *[f"{expr} AS {name}" for name, expr in PER_GAME_EXPRS.items()],
        *[
            f"{venue}_wins / greatest(1, {venue}_games) AS {venue}_win_pct"
            for venue in VENUES
        ],
        f"100 * points_for / ({double(possessions)} * games) AS off_eff",
        f"100 * points_against / ({double(possessions)} * games) AS def_eff",
    )
    return rates.selectExpr("*", "off_eff - def_eff AS net_eff")


def compute_season_stats(
    results: DataFrame,
    keys: Sequence[str] = TEAM_SEASON_KEYS,
    possessions: float = POSSESSIONS,
) -> DataFrame:
    """Compute the record, scoring, margin stddev, venue splits and efficiency of every team that played.

    Select only the columns you need: Spark prunes the unused aggregates and their input columns.
    """
    return with_rates(
        team_games(results).groupBy(*keys).agg(*named_exprs(**build_season_aggs())),
        possessions,
    )


def compute_box_score_efficiency(box_scores: DataFrame) -> DataFrame:
    """Compute tempo, shooting and points per 100 estimated possessions, ignoring incomplete box scores."""

    def sum_team_stat(stat: str) -> str:
        return f"sum(if(win = 1, w_{stat}, l_{stat}))"

    # Count possessions in integer hundredths so that sums are exact and a zero total is reliably detected.
    possession_exprs = [
        f"100L * {side}_fga + 44L * {side}_fta + 100L * {side}_to - 100L * {side}_or AS {side}_hundredths"
        for side in "wl"
    ]
    sides = with_points(
        explode_sides(
            box_scores.dropna(subset=BOX_COLUMNS).selectExpr("*", *possession_exprs)
        )
    )
    possessions = f"{sum_team_stat('hundredths')} / 100"
    opponent_possessions = "sum(if(win = 1, l_hundredths, w_hundredths)) / 100"
    return sides.groupBy(*TEAM_SEASON_KEYS).agg(
        *named_exprs(
            games="count(*)",
            tempo=f"{possessions} / count(*)",
            off_eff=_safe_divide("100 * sum(points_for)", possessions),
            def_eff=_safe_divide("100 * sum(points_against)", opponent_possessions),
            efg_pct=_safe_divide(
                f"{sum_team_stat('fgm')} + 0.5D * {sum_team_stat('fgm3')}",
                sum_team_stat("fga"),
            ),
            off_rebounds=sum_team_stat("or"),
            def_rebounds=sum_team_stat("dr"),
            assists=sum_team_stat("ast"),
            turnovers=sum_team_stat("to"),
            steals=sum_team_stat("stl"),
            blocks=sum_team_stat("blk"),
        )
    )


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"try_divide({numerator}, greatest({denominator}, 0))"
