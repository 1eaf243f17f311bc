"""Forecast evaluation metrics.

Every function takes scored rows, with a ``pred`` in [0, 1] and a 0/1 ``label``, and groups them by
the ``by`` columns. Groups are few and very large, so none is ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions import double, doubles, named_exprs
from matchcast.functions.probability import is_probability
from matchcast.operators.ordering import running_totals
from matchcast.operators.skew import join_summary

BY_MODEL = ("model_name",)

# Clip the probability of the true class to this minimum so that log loss stays finite.
PROBABILITY_EPSILON = 2.0**-52

# Per-row SQL expressions for the metrics that are averaged over games.
ROW_METRIC_EXPRS = {
    "accuracy": "int(int(pred > 0.5D) = label)",
    "brier": "(pred - label) * (pred - label)",
    "log_loss": f"-ln(greatest(if(label = 1, pred, 1 - pred), {double(PROBABILITY_EPSILON)}))",
}
MEAN_METRICS = {name: f"avg({expr})" for name, expr in ROW_METRIC_EXPRS.items()}
METRICS = (*MEAN_METRICS, "auc")
HIGHER_IS_BETTER = ("accuracy", "auc")


def join_forecasts_to_results(
    forecasts: DataFrame, labelled_games: DataFrame
) -> DataFrame:
    """Inner join the forecasts that have a valid probability to their labelled games."""
    return forecasts.filter(is_probability("pred")).join(labelled_games, "game_id")


def evaluate(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    metrics: Sequence[str] = ("brier", "log_loss", "auc"),
    rank_decimals: int | None = None,
) -> DataFrame:
    """Compute the number of ``games`` and the requested metrics per group.

    AUC is exact, gives ties half credit and is null if either class is missing. If ``rank_decimals``
    is set, predictions are rounded to that many decimals before ranking.
    """
    if unknown := set(metrics) - set(METRICS):
        raise ValueError(f"Unknown metrics {sorted(unknown)}; choose from {METRICS}")
    if "auc" not in metrics:
        return scored.groupBy(*by).agg(
            *named_exprs(
                games="count(*)", **{name: MEAN_METRICS[name] for name in metrics}
            )
        )
    threshold = "pred" if rank_decimals is None else f"round(pred, {rank_decimals})"
    threshold_counts = _count_by_threshold(
        scored,
        by,
        threshold,
        **{
            name: f"sum({ROW_METRIC_EXPRS[name]})"
            for name in metrics
            if name in ROW_METRIC_EXPRS
        },
    )
    count_expr = "sum(positives + negatives)"
    auc_expr = "try_divide(sum(negatives * (positives_before + positives / 2)), 1D * sum(positives) * sum(negatives))"
    metric_exprs = {
        name: auc_expr if name == "auc" else f"sum({name}) / {count_expr}"
        for name in metrics
    }
    return threshold_counts.groupBy(*by).agg(
        *named_exprs(games=count_expr, **metric_exprs)
    )


def _count_by_threshold(
    scored: DataFrame, by: Sequence[str], threshold: str = "pred", **sums: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct threshold, with running totals over all higher thresholds."""
    counts = scored.groupBy(*by, *named_exprs(threshold=threshold)).agg(
        *named_exprs(
            positives="count_if(label = 1)",
            negatives="count_if(label = 0)",
            points="1",
            **sums,
        )
    )
    return running_totals(
        counts, by, [F.desc("threshold")], ["positives", "negatives", "points"]
    )


def leaderboard(scored: DataFrame) -> DataFrame:
    """Return each model's Brier score, log loss and AUC, ranked so that ``place`` 1 has the lowest Brier score."""
    return evaluate(scored).selectExpr(
        "*", "row_number() OVER (ORDER BY round(brier, 9), model_name) AS place"
    )


def compute_roc_curve(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the full ROC curve: the origin, then one point per distinct prediction in descending order."""
    points = _count_by_threshold(scored, by).selectExpr(
        "*",
        "explode(if(points_before = 0, array(true, false), array(false))) AS is_origin",
    )
    return points.selectExpr(
        *by,
        "if(is_origin, 0, points_before + 1) AS point_no",
        "if(is_origin, NULL, threshold) AS threshold",
        "if(is_origin, 0, positives_before + positives) AS true_pos",
        "if(is_origin, 0, negatives_before + negatives) AS false_pos",
        "try_divide(true_pos, positives_total) AS tpr",
        "try_divide(false_pos, negatives_total) AS fpr",
    )


def approx_auc(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, quantiles: int = 1000
) -> DataFrame:
    """Approximate AUC in one pass without sorting the input, to within ``1.5 / quantiles`` for any distribution.

    Each class's predictions are replaced by evenly spaced quantiles from a mergeable sketch. This
    shifts its CDF by at most half a quantile step, plus a quarter step of sketch error.
    """
    quantile_levels = doubles((step + 0.5) / quantiles for step in range(quantiles))
    sketches = scored.groupBy(*by, "label").agg(
        *named_exprs(
            games="count(*)",
            cuts=f"percentile_approx(pred, {quantile_levels}, {4 * quantiles})",
        )
    )
    quantile_preds = sketches.selectExpr(*by, "label", "games", "explode(cuts) AS pred")
    rank_window = Window.partitionBy(*by).orderBy("pred")
    mean_rank = (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
    mann_whitney_u = f"sum(label * mean_rank) - {quantiles * (quantiles + 1) // 2}"
    grouped = quantile_preds.withColumn("mean_rank", mean_rank).groupBy(*by)
    return grouped.agg(
        *named_exprs(
            positives="max(label * games)",
            negatives="max((1 - label) * games)",
            auc=f"if(min(label) < max(label), ({mann_whitney_u}) / {quantiles**2}, NULL)",
        )
    )


def build_classification_report(
    scored: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and support-weighted averages, and accuracy."""
    agg_exprs = {"games": "count(*)", "accuracy": MEAN_METRICS["accuracy"]}
    for label in (0, 1):
        support = f"count_if(label = {label})"
        predicted_count = f"count_if(int(pred > 0.5D) = {label})"
        true_positives = f"count_if(label = {label} AND int(pred > 0.5D) = {label})"
        agg_exprs[f"support{label}"] = support
        agg_exprs[f"precision{label}"] = (
            f"{true_positives} / greatest({predicted_count}, 1)"
        )
        agg_exprs[f"recall{label}"] = f"{true_positives} / greatest({support}, 1)"
        agg_exprs[f"f1{label}"] = (
            f"2 * {true_positives} / greatest({support} + {predicted_count}, 1)"
        )
    # Each report row is a weighted average of the two classes, with its own weights.
    stack_expr = """stack(4,
        '0', support0, 1D, 0D,
        '1', support1, 0D, 1D,
        'macro', games, 0.5D, 0.5D,
        'weighted', games, support0 / games, support1 / games
    ) AS (row_name, support, share0, share1)"""
    score_exprs = [
        f"share0 * {name}0 + share1 * {name}1 AS {name}"
        for name in ("precision", "recall", "f1")
    ]
    class_metrics = scored.groupBy(*by).agg(*named_exprs(**agg_exprs))
    return class_metrics.selectExpr("*", stack_expr).selectExpr(
        *by, "row_name", "support", *score_exprs, "accuracy"
    )


def build_calibration_table(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, bins: int = 10
) -> DataFrame:
    """Compute the mean prediction and observed win rate in equal-width, right-closed bins. Empty bins are omitted."""
    when_clauses = " ".join(
        f"WHEN pred <= {double((i + 1) / bins)} THEN {i}" for i in range(bins)
    )
    binned = scored.groupBy(*by, *named_exprs(bin=f"CASE {when_clauses} END"))
    return binned.agg(
        *named_exprs(
            games="count(*)", mean_pred="avg(pred)", observed_rate="avg(label)"
        )
    )


def build_prediction_histogram(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, bins: int = 20
) -> DataFrame:
    """Build histograms of all, correct and incorrect predictions, each binned over its own value range."""
    keys = [*by, "subset"]
    subsets = scored.selectExpr(
        *by,
        "pred",
        "explode(array('all', if(int(pred > 0.5D) = label, 'correct', 'incorrect'))) AS subset",
    )
    padding = "if(min(pred) = max(pred), 0.5D, 0D)"
    ranges = subsets.groupBy(*keys).agg(
        *named_exprs(low=f"min(pred) - {padding}", high=f"max(pred) + {padding}")
    )
    bin_counts = (
        join_summary(subsets, ranges, keys)
        .groupBy(
            *keys,
            "low",
            "high",
            *named_exprs(
                bin=f"int(least({bins - 1}, {bins} * (pred - low) / (high - low)))"
            ),
        )
        .count()
        .groupBy(*keys, "low", "high")
        .agg(*named_exprs(counts="map_from_entries(collect_list(struct(bin, count)))"))
    )
    return bin_counts.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        *keys,
        "bin",
        f"low + bin * (high - low) / {bins} AS bin_low",
        f"low + (bin + 1) * (high - low) / {bins} AS bin_high",
        "coalesce(try_element_at(counts, bin), 0) AS games",
    )


def compute_seed_performance(
    scored: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute forecast metrics per matchup of integer seeds. Requires ``team1_seed`` and ``team2_seed``."""
    # Truncate seeds to integers. A seed that overflows bigint becomes the maximum bigint.
    seed_exprs = {
        f"seed{side}": f"coalesce(try_cast(team{side}_seed AS bigint), {2**63 - 1})"
        for side in (1, 2)
    }
    matchup_metrics = scored.groupBy(*by, *named_exprs(**seed_exprs)).agg(
        *named_exprs(
            games="count(*)",
            team1_win_rate="avg(label)",
            mean_pred="avg(pred)",
            brier=MEAN_METRICS["brier"],
            log_loss=f"if(count(*) > 1, {MEAN_METRICS['log_loss']}, 0D)",
        )
    )
    keys = [*by, *seed_exprs]
    return matchup_metrics.selectExpr(
        *keys,
        "concat(seed1, ' vs ', seed2) AS matchup",
        f"* EXCEPT ({', '.join(keys)})",
    )


def get_top_seed_matchups(
    performance: DataFrame,
    by: Sequence[str] = BY_MODEL,
    top_n: int = 20,
    min_games: int = 5,
) -> DataFrame:
    """Return the most frequent matchups from :func:`compute_seed_performance` with at least ``min_games`` games."""
    rank_window = Window.partitionBy(*by).orderBy(F.desc("games"), "seed1", "seed2")
    return (
        performance.filter(f"games >= {min_games}")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select(*by, "place", "seed1", "seed2", "games", "team1_win_rate", "mean_pred")
    )
