"""Blend and calibrate game forecasts from external models.

Every job that computes blend weights also saves them to ``ensemble.json`` for :func:`score_saved_blend`.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.probability import (
    is_probability,
    predicted_class,
    weighted_sum,
)
from matchcast.ml.calibration import calibrate_forecasts
from matchcast.ml.ensembles import blend_coefficients
from matchcast.operators import blends, metrics, splits
from matchcast.plans.matchups import labelled_games
from matchcast.runtime import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    create_small_df,
)
from matchcast.sources import files, sinks
from matchcast.sources.tables import read_table

_REPORT_SCHEMA = (
    "method string, games bigint, brier double, log_loss double, auc double, "
    "best_model string, best_brier double, improvement double"
)
_BLEND_FIELDS = "method: string, members: bigint, team1_win_prob: double"


def _load_member_forecasts(
    spark: SparkSession, data_dir: str
) -> tuple[list[str], list[str], DataFrame]:
    """Return the ensemble members' names, their column names and their forecasts pivoted to one row per game."""
    forecasts = read_table(spark, data_dir, "game_forecasts")
    names = blends.member_names(forecasts)
    return (
        names,
        blends.member_columns(names),
        blends.member_table(forecasts, labelled_games(spark, data_dir), names),
    )


def blend_and_sharpen(
    spark: SparkSession, data_dir: str, temperature: float = 1.5
) -> DataFrame:
    """Average the models' forecasts for each game, sharpen the blend and add the predicted class."""
    return blends.blend_and_sharpen(
        read_table(spark, data_dir, "game_forecasts"), temperature
    )


def blend_inverse_brier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Weight the models by inverse Brier score and blend their forecasts for all games, including unplayed ones.

    ``weights``, keyed by model name, overrides the learned weights and is not normalized; omitted models
    get zero weight. Each member's Brier score and weight are written to the ``weights`` output.
    """
    names, columns, member_forecasts = _load_member_forecasts(spark, data_dir)
    if unknown_models := set(weights or ()) - set(names):
        raise ValueError(
            f"There are no forecasts from {sorted(unknown_models)}; the models are {names}"
        )
    member_forecasts = materialize(member_forecasts)
    brier_scores = blends.member_briers(member_forecasts, columns)
    if weights is None:
        member_weights = blends.inverse_brier_weights(brier_scores)
        blend = blends.convex_blend(columns, member_weights)
    else:
        member_weights = [float(weights.get(name, 0.0)) for name in names]
        blend = weighted_sum(columns, member_weights)
    summary = create_small_df(
        spark,
        zip(names, brier_scores, member_weights),
        "model_name string, brier double, weight double",
    )
    blend_dir = resolve_output_dir(spark, "blend", output_dir)
    sinks.write_summary(summary, f"{blend_dir}/weights")
    _save_blends(spark, names, {"weighted_average": member_weights}, blend_dir)
    return member_forecasts.filter("is_forecast").select(
        "game_id", "label", blend.alias("pred")
    )


def blend_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn blend weights by logistic regression on the models' forecasts, and rank the members by weight.

    Writes the weights to ``weights`` and the blend's Brier score and log loss to ``blend_scores``.
    """
    names, columns, member_forecasts = _load_member_forecasts(spark, data_dir)
    labelled = materialize(member_forecasts.filter("label IS NOT NULL"))
    coefficients, game_count = run_concurrently(
        spark, lambda: blend_coefficients(labelled, columns), labelled.count
    )
    weights = blends.normalized(coefficients)
    ranked = sorted(zip(names, coefficients, weights), key=lambda member: -member[2])
    summary = create_small_df(
        spark,
        [
            (name, game_count, coefficient, weight, rank)
            for rank, (name, coefficient, weight) in enumerate(ranked, 1)
        ],
        "model_name string, games bigint, coefficient double, weight double, place int",
    )
    scores = metrics.evaluate(
        labelled.withColumn("pred", weighted_sum(columns, weights)),
        [],
        ["brier", "log_loss"],
    )
    blend_dir = resolve_output_dir(spark, "blend", output_dir)
    sinks.write_summaries(
        spark, {"weights": summary, "blend_scores": scores}, blend_dir
    )
    _save_blends(spark, names, {"logistic_weights": weights}, blend_dir)
    return summary


def ensemble_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend the models by simple and weighted average, and report the improvement over the best single model.

    Writes every game's label, blends and member forecasts to ``predictions``, the ``calibration`` of
    both blends and of the best member, and each method's weights to ``ensemble.json``.
    """
    names, columns, member_forecasts = _load_member_forecasts(spark, data_dir)
    labelled = materialize(member_forecasts.filter("label IS NOT NULL"))
    brier_scores = blends.member_briers(labelled, columns)
    blend_dir = resolve_output_dir(spark, "ensemble", output_dir)
    methods = _compute_blend_weights(names, brier_scores)
    _save_blends(spark, names, methods, blend_dir)
    if not methods:
        return create_small_df(spark, [], _REPORT_SCHEMA)
    best_brier, best_model, best_column = min(zip(brier_scores, names, columns))
    blended = labelled.withColumns(
        {
            method: blends.convex_blend(columns, weights)
            for method, weights in methods.items()
        }
    )
    scored = blended.withColumn("best_member", F.col(best_column)).unpivot(
        "label", [*methods, "best_member"], "method", "pred"
    )

    leading_columns = ["game_id", "label", *methods]
    tables = {
        "predictions": blended.select(*leading_columns, *columns).toDF(
            *_deduplicate_column_names([*leading_columns, *names])
        ),
        "calibration": metrics.build_calibration_table(scored, ["method"]),
    }
    # Round blended predictions before ranking so that floating-point error does not break ties.
    report, _ = run_concurrently(
        spark,
        lambda: metrics.evaluate(
            scored.filter("method != 'best_member'"), ["method"], rank_decimals=9
        ),
        lambda: sinks.write_tables(spark, tables, blend_dir),
    )
    return report.withColumns(
        {
            "best_model": F.lit(best_model),
            "best_brier": F.lit(best_brier),
            "improvement": best_brier - F.col("brier"),
        }
    )


def score_saved_blend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    blend_dir: str | None = None,
) -> DataFrame:
    """Score games with a saved blend of the external models, returning one row per game and saved method.

    ``blend_dir`` is the output directory of :func:`ensemble_report`, :func:`blend_inverse_brier` or
    :func:`blend_logistic`. If given, all games in ``game_forecasts`` are scored and no labels are read.
    Otherwise, the simple and weighted average blends are saved first, and only games with no result are scored.
    Models that are not in a blend are ignored, and missing or invalid member forecasts default to 0.5.
    """
    forecasts = read_table(spark, data_dir, "game_forecasts")
    if blend_dir is None:
        blend_dir = resolve_output_dir(spark, "ensemble", output_dir)
        names, columns, member_forecasts = _load_member_forecasts(spark, data_dir)
        _save_blends(
            spark,
            names,
            _compute_blend_weights(
                names, blends.member_briers(member_forecasts, columns)
            ),
            blend_dir,
        )
        forecasts = forecasts.join(
            labelled_games(spark, data_dir), "game_id", "left_anti"
        )
    methods = _load_blends(spark, blend_dir)
    members = sorted({name for weights in methods.values() for name in weights})
    columns = dict(zip(members, blends.member_columns(members)))

    def build_blend_struct(method: str, weights: dict[str, float]) -> Column:
        blend_fn = (
            blends.convex_blend
            if blends.is_convex(list(weights.values()))
            else weighted_sum
        )
        probability = blend_fn(
            [columns[name] for name in weights], list(weights.values())
        )
        return F.struct(F.lit(method), F.lit(len(weights)), probability)

    blend_structs = F.array(*starmap(build_blend_struct, methods.items())).cast(
        f"array<struct<{_BLEND_FIELDS}>>"
    )
    scored = blends.member_table(forecasts, None, members).select(
        "game_id", F.inline(blend_structs)
    )
    prediction = predicted_class(F.round("team1_win_prob", 9), win_at_half=True)
    return scored.withColumns(
        {"team2_win_prob": 1 - F.col("team1_win_prob"), "predicted_class": prediction}
    )


def _compute_blend_weights(
    names: Sequence[str], brier_scores: Sequence[float | None]
) -> dict[str, list[float]]:
    """Return the weights for the simple and weighted averages, or an empty dict if there are no labelled games."""
    if not brier_scores or brier_scores[0] is None:
        return {}
    return {
        "simple_average": blends.normalized([1.0] * len(names)),
        "weighted_average": blends.inverse_brier_weights(brier_scores),
    }


def _save_blends(
    spark: SparkSession,
    names: Sequence[str],
    methods: Mapping[str, list[float]],
    blend_dir: str,
) -> None:
    weights_by_method = {
        method: dict(zip(names, weights)) for method, weights in methods.items()
    }
    sinks.write_json(
        spark, {"weights": weights_by_method}, f"{blend_dir}/ensemble.json"
    )


def _load_blends(spark: SparkSession, blend_dir: str) -> dict[str, dict[str, float]]:
    if not files.exists(spark, f"{blend_dir}/ensemble.json"):
        raise FileNotFoundError(
            f"There is no saved blend at {blend_dir}; run one of the blending jobs first"
        )
    return json.loads(files.read_text(spark, f"{blend_dir}/ensemble.json"))["weights"]


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to empty or duplicate names. Spark cannot write columns whose names differ only by case."""
    unique_names: dict[str, str] = {}
    for name in names:
        while not name or name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def calibrate_holdout(
    spark: SparkSession,
    data_dir: str,
    validation_seasons: Sequence[int] = splits.HOLDOUT_SEASONS,
) -> DataFrame:
    """Fit an isotonic calibration for each model on the validation seasons and apply it to all its forecasts."""
    validation_games = labelled_games(spark, data_dir).filter(
        splits.in_seasons(validation_seasons)
    )
    forecasts = (
        read_table(spark, data_dir, "game_forecasts")
        .filter(is_probability("pred"))
        .join(validation_games.select("game_id", "label"), "game_id", "left")
        .selectExpr("*", "label IS NOT NULL AS in_validation")
    )
    calibrated = calibrate_forecasts(forecasts, forecasts.filter("in_validation"))
    return calibrated.select(
        "game_id", "model_name", "in_validation", "pred", "calibrated"
    )
