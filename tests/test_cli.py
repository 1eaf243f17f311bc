"""Test that the CLI exposes every job and its parameters."""

import pytest

from matchcast import cli
from tests.tables import read_csv_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_result_is_printed_or_saved(spark, small_dir, tmp_path, capsys):
    cli.main(["seed_matrix", str(small_dir)])
    assert "opponent_line" in capsys.readouterr().out
    output_dir = tmp_path / "template"
    cli.main(
        [
            "submission_template",
            str(small_dir),
            "--year",
            "2030",
            "--save",
            str(output_dir),
            "--format",
            "csv",
        ]
    )
    assert {row["matchup_id"].split("_")[0] for row in read_csv_rows(output_dir)} == {
        "2030"
    }
