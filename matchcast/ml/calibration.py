"""Isotonic calibration: a non-decreasing mapping from predicted probabilities to observed win rates.

All calibrators are fitted in the same Spark jobs. Wins and games are aggregated per distinct prediction, then
range-partitioned evenly and sorted. Each task runs the pool adjacent violators algorithm (PAVA) on its partition,
which is valid because merge order does not matter. A final pass merges the few remaining blocks per calibrator.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions import doubles, named_exprs
from matchcast.ml.forecasters import Average, CalibratedModel, Forecaster, Isotonic
from matchcast.ml.learners import Learner, FitRequest
from matchcast.ml.scoring import score_each
from matchcast.ml.training_set import TrainingSet
from matchcast.operators.blends import member_names


def fit_isotonic_calibrators(
    scored_df: DataFrame, group_col: str
) -> dict[Hashable, Isotonic]:
    """Fit a least-squares isotonic regression of ``label`` on ``pred`` for each value of ``group_col``.

    ``group_col`` must have low cardinality. Calibrators interpolate linearly between observed predictions and are
    constant outside that range. Unseen groups get the identity calibrator.
    """
    counts_df = scored_df.groupBy(F.col(group_col).alias("map"), "pred").agg(
        *named_exprs(wins="sum(label)", games="count(*)")
    )
    sorted_df = counts_df.repartitionByRange("map", "pred").sortWithinPartitions(
        "map", "pred"
    )
    blocks_df = sorted_df.selectExpr(
        "map", "pred AS low", "pred AS high", "wins", "games"
    )
    blocks_df = (
        blocks_df.mapInArrow(_pool_adjacent_violators, blocks_df.schema)
        .repartition("map")
        .sortWithinPartitions("map", "low")
    )
    rates_by_group = defaultdict(dict)
    for key, low, high, wins, games in blocks_df.mapInArrow(
        _pool_adjacent_violators, blocks_df.schema
    ).collect():
        rates_by_group[key] |= dict.fromkeys((low, high), wins / games)
    calibrators = {
        key: Isotonic(list(rates), list(rates.values()))
        for key, rates in rates_by_group.items()
    }
    return defaultdict(lambda: Isotonic([0.0, 1.0], [0.0, 1.0]), calibrators)


def calibrate_all(
    pairs: Mapping[Hashable, tuple[Forecaster, TrainingSet]],
) -> dict[Hashable, CalibratedModel]:
    """Calibrate each fitted model on its holdout set."""
    calibrators = (
        fit_isotonic_calibrators(score_each(pairs.values()), "pair") if pairs else {}
    )
    return {
        key: CalibratedModel(model, calibrators[i])
        for i, (key, (model, _)) in enumerate(pairs.items())
    }


@dataclass(frozen=True)
class CrossCalibration:
    """Cross-validated calibration: calibrate on each fold after fitting on the others, then average the predictions."""

    learner: Learner

    def orders(self, train: TrainingSet) -> dict[str, FitRequest]:
        return {
            f"fold_{fold}": FitRequest(
                self.learner, train.without(fold), calibrate_on=train.only(fold)
            )
            for fold in train.folds
        }

    def combine(self, train: TrainingSet, fitted: Mapping[str, Forecaster]) -> Average:
        return Average(dict(fitted))


def calibrate_forecasts(forecasts_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Add a ``calibrated`` column to external forecasts, fitting one calibrator per model on ``validation_df``.

    Forecasts from models with no validation rows pass through unchanged.
    """
    model_names = member_names(validation_df)
    calibrators = fit_isotonic_calibrators(validation_df, "model_name")
    return apply_calibrators(
        forecasts_df,
        {name: calibrators[name] for name in model_names},
        "model_name",
        "calibrated",
    )


def apply_calibrators(
    df: DataFrame,
    calibrators: Mapping[Hashable, Isotonic],
    group_col: str,
    output_col: str,
) -> DataFrame:
    """Calibrate ``pred`` by group into ``output_col``. Nulls and groups with no calibrator pass through unchanged.

    All calibrators' knots are concatenated into one array literal. A binary search finds the last knot at or below
    each row's prediction within its calibrator. Each step is one projection, and Spark's codegen fuses them all.
    """
    if not calibrators:
        return df.withColumn(output_col, F.col("pred"))
    knot_counts = np.array(
        [len(calibrator.knots) for calibrator in calibrators.values()]
    )
    knots = np.concatenate([calibrator.knots for calibrator in calibrators.values()])
    rates = np.concatenate([calibrator.rates for calibrator in calibrators.values()])
    knot_deltas = np.diff(knots, append=0.0)
    rate_deltas = np.diff(rates, append=0.0)
    end_indices = knot_counts.cumsum() - 1
    knot_deltas[end_indices], rate_deltas[end_indices] = 1.0, 0.0
    knots, rates, knot_deltas, rate_deltas = map(
        doubles, (knots, rates, knot_deltas, rate_deltas)
    )

    def select_group_index(indices: np.ndarray) -> Column:
        return F.coalesce(
            *[
                F.when(F.col(group_col) == key, index)
                for key, index in zip(calibrators, indices.tolist())
            ]
        )

    search_df = df.withColumns(
        {
            "_knot": select_group_index(end_indices + 1 - knot_counts),
            "_last_knot": select_group_index(end_indices),
        }
    )
    for power in reversed(range(int(knot_counts.max() - 1).bit_length())):
        candidate_sql = f"least(_knot + {2**power}, _last_knot)"
        search_df = search_df.withColumn(
            "_knot",
            F.expr(f"if({knots}[{candidate_sql}] <= pred, {candidate_sql}, _knot)"),
        )
    interpolation_sql = f"{rates}[_knot] + greatest(pred - {knots}[_knot], 0D) / {knot_deltas}[_knot] * {rate_deltas}[_knot]"
    calibrated_pred = F.expr(
        f"if(_knot IS NULL OR pred IS NULL, pred, least({interpolation_sql}, 1D))"
    )
    return search_df.withColumn(output_col, calibrated_pred).drop("_knot", "_last_knot")


def _pool_adjacent_violators(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted blocks until each group's win rates strictly increase. Only the running result stays in memory."""
    pooled = None
    for batch in batches:
        pooled = _pool_batch(
            batch if pooled is None else pa.concat_batches([pooled, batch])
        )
    if pooled is not None:
        yield pooled


def _pool_batch(blocks: pa.RecordBatch) -> pa.RecordBatch:
    group_ids = blocks["map"].dictionary_encode().indices.to_numpy()
    wins = blocks["wins"].to_numpy()
    games = blocks["games"].to_numpy()
    start_indices = np.arange(len(blocks))
    while True:
        # Merge each run of blocks with non-increasing win rates into one block.
        run_starts = np.flatnonzero(
            np.append(
                True,
                (np.diff(wins / games) > 0) | (np.diff(group_ids[start_indices]) != 0),
            )
        )
        if len(run_starts) == len(start_indices):
            break
        start_indices = start_indices[run_starts]
        wins = np.add.reduceat(wins, run_starts)
        games = np.add.reduceat(games, run_starts)
    end_indices = np.append(start_indices[1:], len(blocks)) - 1
    columns = [
        blocks["map"].take(start_indices),
        blocks["low"].take(start_indices),
        blocks["high"].take(end_indices),
        wins,
        games,
    ]
    return pa.record_batch(columns, schema=blocks.schema)
