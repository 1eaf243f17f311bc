"""Test bracket odds against a brute-force enumeration of all tournament outcomes."""

import pytest

from matchcast.operators.brackets import SLOT_KEYS, STAGES
from matchcast.operators.games import LEAGUE_SEASON_KEYS
from matchcast.plans import submissions
from tests import awkward_rows, brute_force
from tests.awkward_rows import HUGE_INT, UNLISTED, A, B, C
from tests.tables import at, read_csv_rows, to_pandas, write_tables


def test_odds_with_a_play_in_byes_and_missing_forecasts(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", awkward_rows.TABLES)
    bracket = {
        "W02": (B, C),
        "R5W": (A, "W02"),
        "R4X1": (UNLISTED, HUGE_INT),
        "R4X2": (None, None),
        "R5X": ("R4X1", "R4X2"),
        "R6CH": ("R5W", "R5X"),
    }
    forecasts = {(A, B): 0.7, (B, C): 0.7, (A, UNLISTED): 0.0, (A, HUGE_INT): 1.0}

    def get_win_probability(team, opponent):
        return forecasts.get((team, opponent), 1 - forecasts.get((opponent, team), 0.5))

    odds = to_pandas(
        submissions.advancement_odds(spark, str(data_dir), str(tmp_path)),
        "slot_code",
        "team_id",
    )
    assert odds.win_prob.to_dict() == pytest.approx(
        dict(brute_force.slot_win_probabilities(bracket, get_win_probability))
    )
    assert odds.reach_prob["R5W"].to_dict() == pytest.approx({A: 1, B: 0.7, C: 0.3})
    assert len(read_csv_rows(tmp_path / "advancement_odds")) == len(odds)


def test_title_odds_for_four_team_bracket(spark, tmp_path):
    forecasts = {"1_2": 0.8, "3_4": 0.6, "1_3": 0.7, "1_4": 0.9, "2_3": 0.4}
    slots = [("R5A", "W01", "W02"), ("R5B", "W03", "W04"), ("R6CH", "R5A", "R5B")]
    tables = {
        "teams": [(1, "Favourite", 1, "W")],
        "tourney_seeds": [(1, 2025, f"W0{team}", team) for team in (1, 2, 3, 4)],
        "tourney_slots": [(1, 2025, *slot) for slot in slots],
        "submissions": [
            (f"2025_{pair}", prob, at(0)) for pair, prob in forecasts.items()
        ],
    }
    odds = to_pandas(
        submissions.title_odds(spark, str(write_tables(tmp_path, tables))), "team_id"
    )
    assert list(odds.champion) == pytest.approx([0.624, 0.088, 0.216, 0.072])
    assert list(odds.last_2) == pytest.approx([0.8, 0.2, 0.6, 0.4])
    assert list(odds.last_64) == list(odds.last_4) == [1, 1, 1, 1]
    assert list(odds.place) == [1, 3, 2, 4]
    assert list(odds.team_name) == ["Favourite", None, None, None]


def test_win_probabilities_sum_to_one_per_slot(spark, medium_dir):
    odds = to_pandas(
        submissions.advancement_odds(spark, str(medium_dir)), *SLOT_KEYS, "team_id"
    )
    assert odds.win_prob.groupby(SLOT_KEYS).sum().to_numpy() == pytest.approx(1)
    assert (odds.win_prob <= odds.reach_prob + 1e-12).all()


def test_title_odds_are_non_increasing_across_stages(spark, medium_dir):
    odds = to_pandas(
        submissions.title_odds(spark, str(medium_dir)), *LEAGUE_SEASON_KEYS, "place"
    )
    assert odds.champion.groupby(LEAGUE_SEASON_KEYS).sum().to_numpy() == pytest.approx(
        1
    )
    assert odds[[*STAGES, "champion"]].diff(axis=1).max(axis=None) < 1e-12
