"""Batch scoring of multiple models on multiple training sets into a single DataFrame."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.ml.forecasters import (
    ScoringBatch,
    Forecaster,
    to_feature_matrix,
    with_stored_forest_sums,
)
from matchcast.ml.training_set import TrainingStore, TrainingSet
from matchcast.runtime import map_concurrently, union_all

# Models keyed by the folds they score, then by pair index.
_ModelsByFolds = Mapping[tuple[int, ...], Mapping[int, Forecaster]]
_COLUMNS = ("label", "fold", "features")


def score_each(pairs: Iterable[tuple[Forecaster, TrainingSet]]) -> DataFrame:
    """Score one or more (model, dataset) pairs, returning each row's 0-based ``pair`` index, ``label`` and ``pred``.

    Each store is scanned once for all its folds and models, plus once per table-backed forest.
    """
    by_store = defaultdict(lambda: defaultdict(dict))
    for pair_idx, (model, dataset) in enumerate(pairs):
        forests = frozenset(trees for trees, _ in model.stored_spans())
        by_store[dataset.store, forests][tuple(dataset.folds)][pair_idx] = model
    return union_all(
        map_concurrently(
            dataset.spark, lambda key: _score_store(key[0], by_store[key]), by_store
        )
    )


def _score_store(store: TrainingStore, models: _ModelsByFolds) -> DataFrame:
    # A single shard would use only one core, so repartition it by fold.
    df = (
        store.rows
        if store.count > 1
        else store.rows.repartitionById(1 + max(map(max, models)), F.expr("int(fold)"))
    )
    df = df.filter(F.col("fold").isin(*set().union(*models))).select(*_COLUMNS)
    sums_df, spans = with_stored_forest_sums(
        df, (model for by_pair in models.values() for model in by_pair.values())
    )
    return sums_df.mapInArrow(
        partial(_chances, models, spans), "pair long, label long, pred double"
    )


def _chances(
    models: _ModelsByFolds, spans: Sequence[tuple], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for record_batch in batches:
        for folds, by_pair in models.items():
            if len(
                fold_rows := record_batch.filter(
                    np.isin(record_batch["fold"].to_numpy(), folds)
                )
            ):
                batch = ScoringBatch(
                    to_feature_matrix(fold_rows["features"]),
                    spans,
                    fold_rows.columns[len(_COLUMNS) :],
                )
                labels = fold_rows["label"].cast(pa.int64())
                for pair_idx, model in by_pair.items():
                    probs = model.chances(batch)
                    yield pa.record_batch(
                        {
                            "pair": np.full(len(fold_rows), pair_idx),
                            "label": labels,
                            "pred": probs,
                        }
                    )
