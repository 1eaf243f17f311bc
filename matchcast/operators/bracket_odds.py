"""Advancement probabilities for a single bracket. Each Spark task processes whole brackets of at most 68 teams."""

from __future__ import annotations

import sys
from graphlib import TopologicalSorter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ODDS_SCHEMA = (
    "league_id bigint, season int, slot_code string, games_to_final int, "
    "team_id bigint, reach_prob double, win_prob double"
)


def slot_odds(bracket: tuple, sides: pa.Table, forecasts: pa.Table) -> pa.Table:
    """Compute each team's probability of reaching and of winning every slot it can reach.

    A slot's winner is represented as a probability vector over the bracket's teams, computed from the
    vectors of its two sides with two matrix-vector products.
    """
    team_ids = np.unique(sides["team_id"].drop_null().to_numpy())
    pairwise_probs = np.full((len(team_ids), len(team_ids)), 0.5)
    team1_idx, team2_idx = (
        np.searchsorted(team_ids, forecasts[name].to_numpy())
        for name in ("team1_id", "team2_id")
    )
    pairwise_probs[team1_idx, team2_idx] = forecasts["pred"].to_numpy()
    pairwise_probs[team2_idx, team1_idx] = 1.0 - pairwise_probs[team1_idx, team2_idx]

    sides_by_slot: dict[str, list[dict]] = {}
    for side in sides.select(["slot_code", "feeder", "team_id"]).to_pylist():
        sides_by_slot.setdefault(side["slot_code"], []).append(side)
    feeders = {
        slot: {side["feeder"] for side in slot_sides} - {None}
        for slot, slot_sides in sides_by_slot.items()
    }
    slots = list(TopologicalSorter(feeders).static_order())
    games_to_final = dict.fromkeys(slots, 0)
    for slot in reversed(slots):
        games_to_final.update(dict.fromkeys(feeders[slot], games_to_final[slot] + 1))

    row_by_slot = {slot: row for row, slot in enumerate(slots)}
    reachable = np.zeros((len(slots), len(team_ids)), dtype=bool)
    reach_probs = np.zeros(reachable.shape)
    win_probs = np.zeros(reachable.shape)

    def get_side_distribution(side: dict) -> tuple[np.ndarray, np.ndarray]:
        if side["feeder"] is not None:
            return (
                reachable[row_by_slot[side["feeder"]]],
                win_probs[row_by_slot[side["feeder"]]],
            )
        team_mask = team_ids == side["team_id"]
        return team_mask, team_mask.astype(float)

    for row, slot in enumerate(slots):
        (left_mask, left), (right_mask, right) = map(
            get_side_distribution, sides_by_slot[slot]
        )
        reachable[row], reach_probs[row] = left_mask | right_mask, left + right
        is_contested = left_mask.any() and right_mask.any()
        win_probs[row] = (
            left * (pairwise_probs @ right) + right * (pairwise_probs @ left)
            if is_contested
            else reach_probs[row]
        )

    slot_idx, team_idx = np.nonzero(reachable)
    return pa.table(
        {
            "league_id": pa.repeat(bracket[0], len(slot_idx)),
            "season": pa.repeat(bracket[1], len(slot_idx)),
            "slot_code": pa.array(slots, pa.string()).take(slot_idx),
            "games_to_final": pa.array(games_to_final.values(), pa.int32()).take(
                slot_idx
            ),
            "team_id": team_ids[team_idx],
            "reach_prob": reach_probs[reachable],
            "win_prob": win_probs[reachable],
        }
    )
