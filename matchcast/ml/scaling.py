"""Z-score standardisation using the population standard deviation. Spark ML's scaler uses the sample one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions import double, named_exprs
from matchcast.operators.skew import join_summary


def compute_scaling_stats(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``mean_<feature>`` and ``scale_<feature>`` per group. Constant features get scale 1 (centring only)."""
    aggregates = {}
    for name in features:
        # Floating-point error can give a constant feature a tiny standard deviation, so compare min and max instead.
        varies = f"min({name}) < max({name})"
        aggregates[f"mean_{name}"] = f"if({varies}, avg({name}), min({name}))"
        aggregates[f"scale_{name}"] = f"if({varies}, stddev_pop({name}), 1D)"
    return df.groupBy(*group_cols).agg(*named_exprs(**aggregates))


def standardize(
    df: DataFrame,
    stats_df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Add ``z_<feature>`` using the output of :func:`compute_scaling_stats`. Groups without statistics get nulls."""
    z_score_exprs = [
        f"({name} - mean_{name}) / scale_{name} AS z_{name}" for name in features
    ]
    return join_summary(df, stats_df, group_cols, "left").selectExpr(
        *df.columns, *z_score_exprs
    )


def with_feature_vector(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Add or replace the Spark ML vector column ``features``, built from SQL expressions."""
    vector = array_to_vector(F.expr(f"array({', '.join(exprs)})"))
    return df.drop("features").select(
        "*", vector.alias("features", metadata={"ml_attr": {"num_attrs": len(exprs)}})
    )


@dataclass(frozen=True)
class Scaler:
    """A model's ordered feature names, with the means and scales computed at training time."""

    features: list[str]
    means: list[float]
    scales: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute the feature statistics in one pass. Return the identity scaler if ``df`` is empty."""
        summary_col = Summarizer.metrics(
            "count", "mean", "variance", "min", "max"
        ).summary(F.col("features"))
        vectors_df = with_feature_vector(df, [f"double({name})" for name in features])
        summary = (
            vectors_df.groupBy(F.lit("all"))
            .agg(summary_col.alias("found"))
            .select("found.*")
            .first()
        )
        if summary is None:
            return cls.identity(features)
        count, (mean, sample_variance, mins, maxs) = summary[0], [
            vector.toArray() for vector in summary[1:]
        ]
        stddev = np.sqrt(sample_variance * (count - 1) / count)
        varies = mins < maxs
        return cls(
            list(features),
            np.where(varies, mean, mins).tolist(),
            np.where(varies, stddev, 1.0).tolist(),
        )

    @classmethod
    def identity(cls, features: Sequence[str]) -> Scaler:
        """Return a scaler that leaves the features unchanged."""
        return cls(list(features), [0.0] * len(features), [1.0] * len(features))

    def select(self, features: Sequence[str]) -> Scaler:
        """Return a scaler for a subset of the features, in the given order."""
        indices = [self.features.index(name) for name in features]
        return Scaler(
            list(features),
            [self.means[i] for i in indices],
            [self.scales[i] for i in indices],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the standardised ``features`` array. Columns are matched by name; missing columns are treated as 0."""
        input_cols = set(df.columns)
        scaled_exprs = [
            f"({name if name in input_cols else 0} - {double(mean)}) * {double(1 / scale)}"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]
        return df.withColumn("features", F.expr(f"array({', '.join(scaled_exprs)})"))
