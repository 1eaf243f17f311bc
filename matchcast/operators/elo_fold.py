"""Sequential Elo updates, run inside tasks on games that Spark has already grouped and sorted.

Games are streamed in blocks, and the only state carried between blocks is the current group's standings.
A game depends only on its own teams' previous games, so each day in a block is processed in vectorised waves
of independent games, across all groups. Only the dependency chains of very active teams are processed sequentially.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INITIAL_RATING = 1500.0

# A team's game count, the day of its last game and its rating after that game.
STANDING_SCHEMA = "team_id bigint, games bigint, last_day_num int, elo double"

# Processing a block uses a few hundred bytes of memory per game.
BLOCK_GAMES = 1 << 16
# Vectorising a wave is worth the overhead if it has at least N games and at least 1/N of the pending games.
MIN_WAVE_GAMES = 16

# The winner's odds are 10 ** (rating gap / 400). Cap the exponent to avoid overflow.
_MAX_EXPONENT = 300.0


def compute_final_ratings(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each team's final standing per group, with the ``keys`` and ``STANDING_SCHEMA`` columns."""
    state = None
    for games in _coalesce_batches(batches):
        _, completed, state = _rate_block(games, keys, state)
        yield completed
    if state is not None:
        yield state


def compute_pregame_ratings(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each game with its ``game_no`` within the group and the pregame ratings ``w_elo`` and ``l_elo``."""
    state = None
    for games in _coalesce_batches(batches):
        rated_games, _, state = _rate_block(games, keys, state)
        yield rated_games


def compute_chunk_history(games: pa.Table, start_ratings: pa.Table) -> pa.Table:
    """Return the games in one chunk of a season, ordered by ``turn``, with ``w_elo`` and ``l_elo``."""
    rated_games, _ = _rate_chunk(games, start_ratings)
    return pa.table(rated_games).drop_columns("game_no")


def compute_chunk_standings(games: pa.Table, start_ratings: pa.Table) -> pa.Table:
    """Return each team's standing after one chunk, with its ``start`` rating and its sensitivity to it (``survival``)."""
    rated_games, standings = _rate_chunk(games, start_ratings)
    gap = rated_games["w_elo"].to_numpy() - rated_games["l_elo"].to_numpy()
    odds = np.float_power(10.0, np.minimum(gap / 400, _MAX_EXPONENT))
    # One extra pregame rating point reduces a team's gain, or increases its loss, by this amount.
    slope = _compute_rating_delta(rated_games["stake"].to_numpy(), gap, odds) * (
        odds / (1 + odds) * np.log(10) / 400 + 1 / (2200 + gap)
    )
    start = np.empty(len(standings))
    sensitivity = np.ones(len(standings))
    for side in "wl":
        team_idx = pc.index_in(
            rated_games[f"{side}_team_id"], standings["team_id"]
        ).to_numpy()
        start[team_idx] = rated_games[f"{side}_start"].to_numpy()
        np.multiply.at(sensitivity, team_idx, np.clip(1 - slope, 0, 1))
    return (
        pa.table(standings)
        .append_column("start", [start])
        .append_column("survival", [sensitivity])
    )


def _rate_chunk(
    games: pa.Table, start_ratings: pa.Table
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Rate a chunk from ``start_ratings``, falling back to the games' ``w_start`` and ``l_start`` if it is empty."""
    games = games.sort_by("turn")
    columns = {name: games[name].combine_chunks() for name in games.column_names}
    if len(start_ratings):
        team_ids = start_ratings["team_id"].combine_chunks()
        ratings = start_ratings["start"].combine_chunks()
        columns |= {
            f"{side}_start": ratings.take(
                pc.index_in(columns[f"{side}_team_id"], team_ids)
            )
            for side in "wl"
        }
    rated_games, _, standings = _rate_block(
        pa.record_batch(columns), ["league_id", "season", "leg"], None
    )
    return rated_games, standings


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= BLOCK_GAMES:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def _rate_block(
    games: pa.RecordBatch, keys: Sequence[str], state: pa.RecordBatch | None
) -> tuple[pa.RecordBatch, pa.RecordBatch, pa.RecordBatch]:
    """Rate a block and return the rated games, the completed groups' standings and the last group's standings."""
    entries = _build_rating_entries(games, keys, state)
    num_entries = len(entries["team_id"])
    winners = np.arange(num_entries - 2 * len(games), num_entries, 2)
    is_group_start = np.append(
        True, np.any([entries[key][1:] != entries[key][:-1] for key in keys], axis=0)
    )
    group_ids = np.cumsum(is_group_start) - 1

    # Each entry reads its rating from the team's previous entry, or from a copy of its starting rating if there is none.
    team_keys = (
        group_ids * num_entries
        + pa.array(entries["team_id"]).dictionary_encode().indices.to_numpy()
    )
    team_order = np.argsort(team_keys, kind="stable")
    is_first = np.diff(team_keys[team_order], prepend=-1) != 0
    source = np.empty(num_entries, np.int64)
    source[team_order] = np.where(
        is_first, team_order + num_entries, np.roll(team_order, 1)
    )
    ratings = np.tile(entries["elo"], 2)
    _update_ratings(
        ratings, source, winners, games["stake"].to_numpy(), games["day_num"].to_numpy()
    )

    prior_appearances = np.cumsum(entries["games"]) - entries["games"]
    game_no = (prior_appearances - prior_appearances[is_group_start][group_ids])[
        winners
    ] // 2 + 1
    rated_games = (
        games.append_column("game_no", pa.array(game_no))
        .append_column("w_elo", pa.array(ratings[source[winners]]))
        .append_column("l_elo", pa.array(ratings[source[winners + 1]]))
    )
    last_idx = team_order[np.roll(is_first, -1)]
    totals = {
        "games": np.add.reduceat(
            entries["games"][team_order], np.flatnonzero(is_first)
        ),
        "elo": ratings[last_idx],
    }
    standings = pa.record_batch(
        {name: values[last_idx] for name, values in entries.items()} | totals
    )
    num_completed = np.count_nonzero(group_ids[last_idx] < group_ids[-1])
    return (
        rated_games,
        standings.slice(0, num_completed),
        standings.slice(num_completed),
    )


def _build_rating_entries(
    games: pa.RecordBatch, keys: Sequence[str], state: pa.RecordBatch | None
) -> dict[str, np.ndarray]:
    """Return the standings in ``state``, followed by a winner and a loser entry per game in the same schema.

    Starting ratings come from ``w_start`` and ``l_start`` when those columns are present.
    """

    def interleave_sides(name: str) -> np.ndarray:
        return np.column_stack(
            [games[f"{side}_{name}"].to_numpy() for side in "wl"]
        ).ravel()

    entries = {
        **{key: games[key].to_numpy().repeat(2) for key in keys},
        "team_id": interleave_sides("team_id"),
        "games": np.ones(2 * len(games), np.int64),
        "last_day_num": games["day_num"].to_numpy().repeat(2),
        "elo": (
            interleave_sides("start")
            if "w_start" in games.schema.names
            else np.full(2 * len(games), INITIAL_RATING)
        ),
    }
    if state is None:
        return entries
    return {
        name: np.concatenate([state[name].to_numpy(), values])
        for name, values in entries.items()
    }


def _update_ratings(
    ratings: np.ndarray,
    source: np.ndarray,
    winners: np.ndarray,
    stakes: np.ndarray,
    days: np.ndarray,
) -> None:
    """Write postgame ratings in place, at ``winners`` for the winners and ``winners + 1`` for the losers."""
    is_computed = np.ones(len(ratings), bool)
    is_computed[winners] = is_computed[winners + 1] = False
    day_order = np.argsort(days, kind="stable")
    for game_idx in np.split(day_order, np.flatnonzero(np.diff(days[day_order])) + 1):
        pending = winners[game_idx]
        pending_stakes = stakes[game_idx]
        while True:
            is_ready = is_computed[source[pending]] & is_computed[source[pending + 1]]
            ready_idx = pending[is_ready]
            if len(ready_idx) < max(MIN_WAVE_GAMES, len(pending) / MIN_WAVE_GAMES):
                break
            _update_ratings_vectorised(
                ratings, source, ready_idx, pending_stakes[is_ready]
            )
            is_computed[ready_idx] = is_computed[ready_idx + 1] = True
            pending = pending[~is_ready]
            pending_stakes = pending_stakes[~is_ready]
        _play_in_turn(ratings, source, pending, pending_stakes)
        is_computed[pending] = is_computed[pending + 1] = True


def _update_ratings_vectorised(
    ratings: np.ndarray, source: np.ndarray, winners: np.ndarray, stakes: np.ndarray
) -> None:
    winner_elo = ratings[source[winners]]
    loser_elo = ratings[source[winners + 1]]
    gap = winner_elo - loser_elo
    delta = _compute_rating_delta(
        stakes, gap, np.float_power(10.0, np.minimum(gap / 400, _MAX_EXPONENT))
    )
    ratings[winners], ratings[winners + 1] = winner_elo + delta, loser_elo - delta


def _play_in_turn(
    ratings: np.ndarray, source: np.ndarray, winners: np.ndarray, stakes: np.ndarray
) -> None:
    values = memoryview(ratings)
    columns = (winners, source[winners], source[winners + 1], stakes)
    for entry_idx, winner_src, loser_src, stake in zip(
        *(column.tolist() for column in columns)
    ):
        gap = values[winner_src] - values[loser_src]
        delta = _compute_rating_delta(stake, gap, 10.0 ** min(gap / 400, _MAX_EXPONENT))
        values[entry_idx], values[entry_idx + 1] = (
            values[winner_src] + delta,
            values[loser_src] - delta,
        )


def _compute_rating_delta(stake, gap, odds):
    """Return the rating points transferred from loser to winner. Accepts scalars or arrays."""
    return stake * 2.2 / (2.2 + gap / 1000) / (1 + odds)
