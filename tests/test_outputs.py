"""Tests for output files and mutable tables: round trips, reruns and partial write failures."""

import json
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from matchcast.plans import blending, submissions
from matchcast.runtime import resolve_output_dir, get_shared_dir, create_small_df
from matchcast.sources import sinks
from matchcast.sources.season_folders import BatchArchive, SeasonTable
from tests.tables import (
    make_arrow_table,
    read_csv_rows,
    make_game,
    stored,
    to_pandas,
    write_tables,
)


def make_failing_df(spark):
    """Return a DataFrame that raises an error when its last partition is evaluated."""
    return spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('stopped on purpose')) AS id"
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_csv_round_trip_preserves_special_strings(spark, tmp_path):
    texts = [None, "", " ", "  a ", "NA", "null", '"', '""', 'a,"b"', "\\", '\\"']
    texts += ["#", "a\nb", "a\rb", "\t", "Æ\U0001f3c0"]
    df = spark.createDataFrame(
        [(text, number) for number, text in enumerate(texts)], "text string, number int"
    )
    assert (
        list(to_pandas(sinks.write_csv(df, str(tmp_path / "texts")), "number").text)
        == texts
    )


def test_nested_values_are_written_as_json(spark, tmp_path):
    written_df = sinks.write_csv(
        spark.sql("SELECT array('a', 'b') AS names"), str(tmp_path / "out")
    )
    assert written_df.first().names == '["a","b"]'


def test_rerun_overwrites_output_and_keeps_backup(spark, tmp_path):
    sinks.write_csv(spark.range(3), str(tmp_path / "table"))
    assert ids(sinks.write_csv(spark.range(5, 7), str(tmp_path / "table"))) == [5, 6]
    assert [
        len(read_csv_rows(backup_dir))
        for backup_dir in (tmp_path / "_previous").iterdir()
    ] == [3]


def test_failed_rerun_preserves_existing_output(spark, tmp_path):
    sinks.write_csv(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(Exception, match="stopped on purpose"):
        sinks.write_csv(make_failing_df(spark), str(tmp_path / "table"))
    assert len(read_csv_rows(tmp_path / "table")) == 3


def with_season_column(df):
    return df.selectExpr("id", "int(2020 + id % 2) AS season")


def test_failed_table_write_is_not_visible_to_readers(spark, tmp_path):
    table = SeasonTable(spark, str(tmp_path), "id bigint, season int")
    assert not table.exists() and ids(table.read()) == []
    table.replace(with_season_column(spark.range(2)))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(with_season_column(make_failing_df(spark)), [2020, 2021])
    snapshot_df = table.read()
    assert ids(snapshot_df) == [0, 1]
    table.replace(with_season_column(spark.range(7, 8)))
    assert ids(table.read()) == [0, 7] and ids(snapshot_df) == [0, 1]
    assert ids(spark.read.parquet(*table.superseded())) == [1]


def test_archiving_a_batch_is_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 2, 2):
        archive = BatchArchive(spark, str(tmp_path), "id bigint, season int")
        archive.add(with_season_column(spark.range(batch_id, batch_id + 1)), batch_id)
    assert ids(archive.read()) == [0, 1, 2] and ids(archive.read([2020])) == [0, 2]


def test_upserts_and_deletes_are_merged_on_write(spark, tmp_path):
    table, expected = (
        SeasonTable(spark, str(tmp_path), "id bigint, value bigint, season int"),
        {},
    )
    for changes in [{1: 10, 2: 20, 4: 0}, {2: 0, 3: 30}, {1: 11}, {2: 22}, {3: 0}]:
        df = create_small_df(
            spark,
            [(key, value, 2020 + key % 2) for key, value in changes.items()],
            table.schema,
        )
        table.upsert(df, ["id"], deleted_when="value = 0")
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value
        }
        assert sorted(
            spark.read.parquet(*table.read().inputFiles()).collect()
        ) == sorted(expected.items())


def test_output_dir_defaults_to_unique_path_in_shared_dir(spark):
    first_dir = resolve_output_dir(spark, "job")
    second_dir = resolve_output_dir(spark, "job")
    assert first_dir != second_dir and first_dir.startswith(
        f"{get_shared_dir(spark)}/job-"
    )


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_submission_files_match_returned_rows_after_rerun(spark, small_dir, tmp_path):
    submissions.write_submission(
        spark, str(small_dir), str(tmp_path / "new"), year=2024
    )
    result_pdf = to_pandas(
        submissions.write_submission(spark, str(small_dir), str(tmp_path / "new")),
        "matchup_id",
    )

    def read_predictions(subdir):
        return sorted(
            (row["ID"], float(row["Pred"]))
            for row in read_csv_rows(tmp_path / "new" / subdir)
        )

    assert read_predictions("submission") == list(result_pdf.pred.items())
    for gender, gender_pdf in result_pdf.groupby("gender"):
        assert read_predictions(f"submission_by_gender/gender={gender}") == list(
            gender_pdf.pred.items()
        )


def test_written_forecasts_are_valid_submission_input(spark, small_dir, tmp_path):
    data_dir = str(small_dir)
    pred_dir = str(tmp_path / "own")
    pairs = submissions.submission_template(spark, data_dir)
    forecast_df = sinks.write_forecasts_by_gender(
        pairs.withColumn("pred", pairs.team1_id / pairs.team2_id), pred_dir
    )
    assert all(
        row.complete
        for row in submissions.validate_submission(
            spark, data_dir, forecast_files=pred_dir
        ).collect()
    )

    result_df = submissions.write_submission(
        spark, data_dir, str(tmp_path), forecast_files=pred_dir, single_file=True
    )
    assert to_pandas(result_df, "matchup_id").equals(
        to_pandas(forecast_df, "matchup_id")
    )
    (csv_path,) = (tmp_path / "submission").glob("*.csv")
    assert len(csv_path.read_text().splitlines()) == 1 + forecast_df.count()


def test_named_predictions_are_written_in_order(
    spark, small_dir, tmp_path, many_partitions
):
    result_pdf = to_pandas(
        submissions.named_predictions(spark, str(small_dir), str(tmp_path)),
        "season",
        "place",
    )
    written_rows = read_csv_rows(tmp_path / "named_predictions")
    assert [(int(row["season"]), int(row["place"])) for row in written_rows] == list(
        result_pdf.index
    )


def test_explicit_blend_weights_are_not_normalised(spark, small_dir, tmp_path):
    blend = to_pandas(
        blending.blend_inverse_brier(
            spark, str(small_dir), str(tmp_path), {"timid": 3}
        ),
        "game_id",
    )
    forecasts = [
        row
        for row in stored(small_dir, "game_forecasts")
        if row["model_name"] == "timid"
    ]
    valid = {
        row["game_id"]: row["pred"]
        for row in forecasts
        if row["pred"] is not None and 0 <= row["pred"] <= 1
    }
    assert list(blend.pred) == pytest.approx(
        [3 * valid.get(game_id, 0.5) for game_id in blend.index]
    )
    assert sum(float(row["weight"]) for row in read_csv_rows(tmp_path / "weights")) == 3
    with pytest.raises(ValueError, match="no forecasts from"):
        blending.blend_inverse_brier(spark, str(small_dir), weights={"nobody": 1})


def test_ensemble_files_reproduce_the_blend(spark, small_dir, tmp_path):
    blending.ensemble_report(spark, str(small_dir), str(tmp_path))
    weights = json.loads((tmp_path / "ensemble.json").read_text())["weights"][
        "weighted_average"
    ]
    games = read_csv_rows(tmp_path / "predictions")
    assert len(games) == len(stored(small_dir, "tourney_results"))
    for row in games:
        expected = sum(float(row[name]) * weight for name, weight in weights.items())
        assert float(row["weighted_average"]) == pytest.approx(expected)
    assert {row["method"] for row in read_csv_rows(tmp_path / "calibration")} >= {
        "weighted_average",
        "best_member",
    }


def test_saved_blend_scores_new_forecasts_without_labels(spark, tmp_path):
    # The completed game gives Brier scores of 0.01 and 0.04, so the weights are 0.8 and 0.2.
    forecasts = [
        (1, "a", 0.9),
        (1, "b", 0.8),
        (2, "a", 0.25),
        (2, "b", 0.75),
        (3, "a", 1.0),
        (3, "b", 55.0),
    ]
    tables = {
        "game_forecasts": forecasts,
        "tourney_results": [make_game(140, 1, 70, 2, 60, game_id=1)],
    }
    data_dir = str(write_tables(tmp_path / "in", tables))
    blend_dir = str(tmp_path / "blend")
    scored_pdf = to_pandas(
        blending.score_saved_blend(spark, data_dir, blend_dir), "game_id", "method"
    )
    assert list(scored_pdf.team1_win_prob) == pytest.approx([0.5, 0.35, 0.75, 0.9])
    assert list(scored_pdf.predicted_class) == [1, 0, 1, 1] and set(
        scored_pdf.members
    ) == {2}

    pq.write_table(
        make_arrow_table("game_forecasts", [(7, "b", 0.0), (7, "new", 1.0)]),
        tmp_path / "game_forecasts.parquet",
    )
    for save_blend, expected_probs in [
        (lambda: None, [0.25, 0.4]),
        (lambda: blending.blend_inverse_brier(spark, data_dir, blend_dir), [0.4]),
        (
            lambda: blending.blend_logistic(spark, data_dir, blend_dir),
            [0.5 * 0.9 / 1.7],
        ),
    ]:
        save_blend()
        new_scored_pdf = to_pandas(
            blending.score_saved_blend(spark, str(tmp_path), blend_dir=blend_dir),
            "method",
        )
        assert list(new_scored_pdf.team1_win_prob) == pytest.approx(expected_probs)


def test_blend_scoring_requires_completed_games_or_saved_blend(spark, tmp_path):
    data_dir = str(write_tables(tmp_path, {"game_forecasts": [(1, "a", 0.9)]}))
    assert blending.score_saved_blend(spark, data_dir).collect() == []
    with pytest.raises(FileNotFoundError, match="no saved blend"):
        blending.score_saved_blend(spark, data_dir, blend_dir=data_dir)
