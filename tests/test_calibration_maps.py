"""Test isotonic calibrators applied as column expressions against direct interpolation."""

import numpy as np
import pandas as pd
import pytest

from matchcast.ml.calibration import apply_calibrators
from matchcast.ml.forecasters import Isotonic
from matchcast.runtime import create_small_df


@pytest.fixture(scope="module")
def maps():
    rng = np.random.default_rng(3)
    return {
        size: Isotonic(*np.sort(rng.random((2, size))).tolist())
        for size in (3, 1, 2, 1025, 8, 9)
    }


def test_applies_matching_calibrator_to_each_row(spark, maps):
    preds = [
        0.0,
        1.0,
        *np.linspace(0, 1, 97),
        *(knot for calibrator in maps.values() for knot in calibrator.knots),
    ]
    df = spark.createDataFrame(
        pd.concat(pd.DataFrame({"size": size, "pred": preds}) for size in maps)
    )
    actual = apply_calibrators(df, maps, "size", "mapped").toArrow().to_pandas()
    assert list(actual.columns) == ["size", "pred", "mapped"] and len(actual) == len(
        maps
    ) * len(preds)
    for size, group in actual.groupby("size"):
        assert group.mapped.to_numpy() == pytest.approx(
            maps[size].at(group.pred.to_numpy()), abs=1e-12
        )


def test_rows_with_null_prediction_or_no_calibrator_are_unchanged(spark, maps):
    df = create_small_df(
        spark, [(3, None), (4, 0.25), (None, 0.75)], "size int, pred double"
    )
    for calibrators in (maps, {}):
        assert [
            row.mapped
            for row in apply_calibrators(df, calibrators, "size", "mapped").collect()
        ] == [None, 0.25, 0.75]


def test_calibration_runs_in_a_single_codegen_stage(spark, maps, configure, capsys):
    configure({"spark.sql.codegen.fallback": "false"})
    calibrated_df = apply_calibrators(
        spark.range(10).selectExpr("id AS size", "id / 10 AS pred"),
        maps,
        "size",
        "mapped",
    )
    calibrated_df.explain()
    plan_lines = capsys.readouterr().out.strip().splitlines()[1:]
    assert (
        plan_lines
        and all("*(1) " in line for line in plan_lines)
        and len(calibrated_df.collect()) == 10
    )
