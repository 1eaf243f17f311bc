"""Labelled training data, prepared once and reused across model fits."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.ml.forecasters import Forecaster, to_feature_matrix, with_probabilities
from matchcast.ml.passes import Shard, ShardTable
from matchcast.ml.scaling import Scaler
from matchcast.ml.trees import NUM_BINS, binned, compute_bin_thresholds
from matchcast.operators.splits import (
    FOLDS,
    RANDOM_SEED,
    compute_fold_sizes,
    with_folds,
)
from matchcast.runtime import materialize, run_concurrently

# Session config key for rows per shard. The default is large enough to justify a task and uses 1 MB per feature.
SHARD_ROWS_SETTING = "spark.matchcast.shardRows"
SHARD_ROWS = 1 << 17


@dataclass(eq=False)
class TrainingStore:
    """``size`` rows in ``count`` partitions of about ``shard_rows`` each, plus the shard formats used for training.

    ``task_rows`` is the session's limit on rows per shard, and therefore on the rows a task processes at once.
    """

    rows: DataFrame
    count: int
    shard_rows: int
    size: int
    task_rows: int = SHARD_ROWS

    @classmethod
    def write(cls, df: DataFrame, size: int) -> TrainingStore:
        """Materialize ``size`` rows. The layout depends only on the games, so fits are reproducible on any cluster."""
        task_rows = int(df.sparkSession.conf.get(SHARD_ROWS_SETTING, str(SHARD_ROWS)))
        num_shards = max(1, math.ceil(size / task_rows))
        sharded_df = materialize(
            df.repartition(num_shards, "game_id").sortWithinPartitions("game_id")
        )
        return cls(
            sharded_df, num_shards, math.ceil(size / num_shards), size, task_rows
        )

    @cached_property
    def values(self) -> ShardTable:
        """Shards with the feature values unchanged."""
        return self._shards(np.asarray)

    @cached_property
    def singles(self) -> ShardTable:
        """Shards with float32 features, stored contiguously for each game."""
        return self._shards(partial(np.asfortranarray, dtype=np.float32))

    @cached_property
    def bins(self) -> ShardTable:
        """Shards with each feature encoded as a one-byte bin index using :attr:`thresholds`."""
        return self._shards(partial(binned, thresholds=self.thresholds))

    @cached_property
    def thresholds(self) -> np.ndarray:
        """Candidate split thresholds for each feature, computed without using the labels.

        Each shard is a random sample of the rows, so each threshold is the median of the per-shard quantiles.
        """
        candidates_df = self.rows.select("features").mapInArrow(
            _compute_candidate_thresholds, "place long, threshold double"
        )
        medians_df = candidates_df.groupBy("place").agg(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY threshold)")
        )
        return (
            medians_df.toArrow()
            .sort_by("place")[1]
            .to_numpy()
            .reshape(-1, NUM_BINS - 1)
        )

    def _shards(self, convert: Callable[[np.ndarray], np.ndarray]) -> ShardTable:
        numbered_df = self.rows.withColumn("number", F.spark_partition_id())
        return ShardTable(
            numbered_df.mapInArrow(
                partial(_serialize_shard, convert), "number int, shard binary"
            ),
            self.count,
        )


@dataclass(frozen=True)
class TrainingSet:
    """Rows with ``game_id``, ``label``, ``fold`` and the standardised ``features`` array.

    ``fold_labels`` maps each of the store's folds in this set to its label-0 and label-1 row counts,
    so fits do not need to count rows. Sets that differ only in their folds share the same store.
    """

    store: TrainingStore
    scaler: Scaler
    fold_labels: dict[int, tuple[int, int]]

    @classmethod
    def build(
        cls,
        examples_df: DataFrame,
        features: Sequence[str],
        folds: int = FOLDS,
        seed: int = RANDOM_SEED,
        standardize: bool = True,
    ) -> TrainingSet:
        """Scale, assign stratified folds and store. ``examples_df`` is read several times, so materialize it first."""
        scaler, label_counts = run_concurrently(
            examples_df.sparkSession,
            lambda: (
                Scaler.fit(examples_df, features)
                if standardize
                else Scaler.identity(features)
            ),
            examples_df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first,
        )
        scaled_df = scaler.transform(examples_df).select("game_id", "label", "features")
        folds_df = (
            with_folds(scaled_df, folds, seed)
            if folds > 1
            else scaled_df.withColumn("fold", F.lit(0))
        )
        fold_labels = dict(
            enumerate(
                zip(*(compute_fold_sizes(count, folds) for count in label_counts))
            )
        )
        return cls(
            TrainingStore.write(folds_df, sum(label_counts)), scaler, fold_labels
        )

    @property
    def spark(self) -> SparkSession:
        return self.store.rows.sparkSession

    @property
    def rows(self) -> DataFrame:
        return self.store.rows.filter(F.col("fold").isin(self.folds))

    @property
    def folds(self) -> list[int]:
        return list(self.fold_labels)

    @property
    def fold_rows(self) -> list[int]:
        return [sum(label_counts) for label_counts in self.fold_labels.values()]

    @property
    def size(self) -> int:
        return sum(self.fold_rows)

    @property
    def width(self) -> int:
        return len(self.scaler.features)

    @property
    def positives(self) -> int:
        return sum(positives for _, positives in self.fold_labels.values())

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.positives < self.size

    def only(self, fold: int) -> TrainingSet:
        """Return the subset containing only ``fold``."""
        return replace(self, fold_labels={fold: self.fold_labels[fold]})

    def without(self, fold: int) -> TrainingSet:
        """Return the subset excluding ``fold``."""
        return replace(
            self,
            fold_labels={
                other: counts
                for other, counts in self.fold_labels.items()
                if other != fold
            },
        )

    def select(self, features: Sequence[str]) -> TrainingSet:
        """Return the same rows with only the given features."""
        elements_sql = ", ".join(
            f"features[{self.scaler.features.index(name)}]" for name in features
        )
        df = self.store.rows.withColumn("features", F.expr(f"array({elements_sql})"))
        return TrainingSet(
            replace(self.store, rows=df), self.scaler.select(features), self.fold_labels
        )

    def through(self, forecasters: Mapping[str, Forecaster]) -> TrainingSet:
        """Return the same rows with the forecasters' predicted probabilities as features."""
        df = with_probabilities(self.store.rows, list(forecasters.values()), "features")
        return TrainingSet(
            replace(self.store, rows=df),
            Scaler.identity(list(forecasters)),
            self.fold_labels,
        )

    def with_columns(self, df: DataFrame, features: Sequence[str]) -> TrainingSet:
        """Build a set using columns of ``df`` as unscaled features. ``df`` must contain the same games and folds."""
        scaler = Scaler.identity(features)
        store = TrainingStore.write(
            scaler.transform(df).select("game_id", "label", "fold", "features"),
            self.size,
        )
        return TrainingSet(store, scaler, self.fold_labels)


def _compute_candidate_thresholds(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if partition := list(batches):
        thresholds = np.concatenate(
            [
                compute_bin_thresholds(row)
                for row in to_feature_matrix(pa.concat_batches(partition)["features"])
            ]
        )
        yield pa.record_batch(
            {"place": np.arange(len(thresholds)), "threshold": thresholds}
        )


def _serialize_shard(
    convert: Callable[[np.ndarray], np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if partition := list(batches):
        batch = pa.concat_batches(partition)
        shard = Shard(
            batch["game_id"].to_numpy(),
            batch["label"].to_numpy().astype(np.int8),
            batch["fold"].to_numpy(),
            convert(to_feature_matrix(batch["features"])),
        )
        yield pa.record_batch({"number": batch["number"][:1], "shard": [shard.pack()]})
