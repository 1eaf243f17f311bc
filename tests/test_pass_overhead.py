"""Tests for overhead that adds up over many short passes: idle tasks, unused tiles and blocking between fit types."""

import gc
import pickle
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from matchcast.ml import passes
from matchcast.ml.forests import RandomForestFit
from matchcast.ml.growth import TreeParams
from matchcast.ml.training_set import SHARD_ROWS_SETTING, TrainingSet
from matchcast.runtime import default_settings

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RowCountingFit(passes.Fit):
    """Stub fit that records, per pass, the row count and the number of shards whose worker has called gc.freeze()."""

    def __init__(self, length):
        self.length, self.totals = length, []

    @property
    def wanted(self):
        return 2 * (len(self.totals) < self.length)

    def sums(self, shard, cache):
        return np.array([len(shard.labels), gc.get_freeze_count() > 10_000], float)

    def advance(self, decision):
        self.totals.append(decision.tolist())

    def outcome(self):
        return self.totals


class OtherFit(RowCountingFit):
    """A second fit type, used to check that fit types are scheduled independently."""


@pytest.fixture(scope="module")
def shards(spark):
    games = spark.range(200).selectExpr(
        "id AS game_id", "sin(id) AS lead", "int(id % 2) AS label"
    )
    with default_settings(spark, {SHARD_ROWS_SETTING: "100"}):
        return TrainingSet.build(
            games, ["lead"], folds=1, standardize=False
        ).store.values


def test_workers_exclude_loaded_modules_from_gc(shards):
    assert passes.run([(shards, RowCountingFit(1))]) == [[[200, 2]]]


def test_fit_types_are_scheduled_independently(shards, monkeypatch):
    original, fit_types = passes._decisions, []

    def record_fit_types(tiles, placements, fits_by_lane, code):
        fit_types.append(
            {type(fit) for lane_fits in fits_by_lane for fit in lane_fits.values()}
        )
        return original(tiles, placements, fits_by_lane, code)

    monkeypatch.setattr(passes, "_decisions", record_fit_types)
    results = passes.run([(shards, RowCountingFit(2)), (shards, OtherFit(1))])
    assert [[num_rows for num_rows, _ in totals] for totals in results] == [
        [200, 200],
        [200],
    ]
    assert list(map(len, fit_types)) == [1, 1, 1]


def test_tiles_of_completed_lane_are_released(shards, monkeypatch):
    original, tile_counts = passes._decisions, []
    monkeypatch.setattr(passes, "STORE_EVERY", 2)
    monkeypatch.setattr(passes, "TASKS_PER_CORE", 4)
    monkeypatch.setattr(
        passes,
        "_decisions",
        lambda *args: tile_counts.append(args[0].count()) or original(*args),
    )
    _, long_fit_totals = passes.run(
        [(shards, RowCountingFit(1)), (shards, RowCountingFit(3))]
    )
    assert (
        tile_counts == [4, 4, 2]
        and [num_rows for num_rows, _ in long_fit_totals] == [200] * 3
    )


def test_code_is_pickled_once_and_runs_without_library_installed():
    shard = passes.Shard(
        np.arange(9), np.ones(9, np.int8), np.zeros(9, int), np.zeros((1, 9), np.uint8)
    )
    code = passes._SerializedCode()
    forest_fit = RandomForestFit([0], [0], TreeParams(1, 1, bagged=True), 1)
    first_fn, second_fn = (
        code.summing([{0: forest_fit.for_one_pass()}]) for _ in range(2)
    )
    assert first_fn.args[0] is second_fn.args[0]
    pickled_task = cloudpickle.dumps((second_fn, [(0, shard.pack(), pickle.dumps({}))]))
    script = (
        "import pickle, sys; sys.modules['matchcast'] = None; run, tiles = pickle.load(sys.stdin.buffer); "
        "pickle.dump(list(run(0, tiles)), sys.stdout.buffer)"
    )
    ((_, sums),) = pickle.loads(
        subprocess.check_output([sys.executable, "-c", script], input=pickled_task)
    )
    assert np.array_equal(sums, forest_fit.sums(shard, {}))
