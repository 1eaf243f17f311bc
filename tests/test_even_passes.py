"""Test that shards are load-balanced across cores and that splitting or serialising them does not change a model."""

from collections import Counter

import numpy as np
import pytest

from matchcast.ml import passes
from matchcast.ml.fitting import fit_all
from matchcast.ml.learners import Learner
from matchcast.ml.network import NeuralNetworkFit
from matchcast.ml.training_set import SHARD_ROWS_SETTING, TrainingSet


def test_remainder_shard_is_split_across_all_tasks():
    network = NeuralNetworkFit([0], 10, 2, **Learner("neural").settings)
    fit_groups = [passes._FitGroup(passes.ShardTable(None, 13), {0: network}, 1.0)]
    task_loads = Counter()
    for tasks in passes._places(fit_groups, 12, 12)[0]:
        task_loads.update(dict.fromkeys(tasks, 1 / len(tasks)))
    assert list(task_loads.values()) == pytest.approx([13 / 12] * 12)
    network.divisible = False
    assert list(map(len, passes._places(fit_groups, 12, 12)[0])) == [1] * 13


def test_splitting_shards_does_not_change_models(spark, configure, monkeypatch):
    games_df = spark.range(5000).selectExpr(
        "id AS game_id", "sin(id) AS lead", "int(sin(id) > cos(7 * id)) AS label"
    )
    configure({SHARD_ROWS_SETTING: "1700"})
    train = TrainingSet.build(games_df, ["lead"], folds=1, standardize=False)
    learners = {
        "trees": Learner("boosted", rounds=2, max_depth=2),
        "network": Learner("neural", passes=3),
    }
    expected = fit_all(train, learners)
    assign_tasks = passes._places
    assignments = []
    monkeypatch.setattr(
        passes,
        "_places",
        lambda groups, *_: assignments.append(assign_tasks(groups, 2, 2))
        or assignments[-1],
    )
    actual = fit_all(train, learners)
    assert [list(map(len, shard_tasks)) for (shard_tasks,) in assignments] == [
        [1, 1, 2]
    ] * 2
    assert np.array_equal(actual["trees"].nodes, expected["trees"].nodes)
    np.testing.assert_allclose(
        actual["network"].layers[0], expected["network"].layers[0], rtol=0, atol=1e-12
    )


@pytest.mark.parametrize("order", "CF")
def test_shard_unpack_is_zero_copy(order):
    values = np.arange(33, dtype=np.float32).reshape(3, 11).copy(order)
    packed = passes.Shard(
        np.arange(11), np.ones(11, np.int8), np.zeros(11, np.int32), values
    ).pack()
    shard = passes.Shard.unpack(packed)
    assert (
        np.array_equal(shard.values, values) and shard.values.strides == values.strides
    )
    assert shard.values.flags.aligned and np.shares_memory(
        shard.values, np.frombuffer(packed, np.uint8)
    )
