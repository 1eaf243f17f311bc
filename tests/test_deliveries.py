"""Test ingestion from directories of CSV files. The malformed lines and files are synthetic test data."""

import csv
import io
import logging
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchcast.functions.csv_fields import split_fields
from matchcast.plans import matchups
from matchcast.sources import deliveries, files
from matchcast.sources.tables import read_table
from tests.tables import stored, to_pandas, write_tables


@pytest.fixture(scope="module")
def delivery_lines(small_dir):
    lines = stored(small_dir, "raw_lines")
    first_drop_id = min(line["drop_id"] for line in lines)
    drop_lines = [
        {**line, "drop_id": deliveries.FOLDER_DROP_ID}
        for line in lines
        if line["drop_id"] == first_drop_id
    ]
    return sorted(drop_lines, key=lambda line: (line["file_name"], line["line_no"]))


@pytest.fixture(scope="module")
def lines_dir(tmp_path_factory, delivery_lines):
    return write_tables(tmp_path_factory.mktemp("lines"), {"raw_lines": delivery_lines})


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory, delivery_lines):
    data_dir = tmp_path_factory.mktemp("delivery")
    by_file = groupby(delivery_lines, key=lambda line: line["file_name"])
    write_files(
        data_dir / "raw",
        {name: [line["line_text"] for line in lines] for name, lines in by_file},
    )
    return data_dir


def write_files(data_dir, contents, line_ending="\n"):
    data_dir.mkdir(exist_ok=True)
    for name, lines in contents.items():
        (data_dir / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(data_dir)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=6), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = spark.createDataFrame(
        [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        row[0] for row in lines_df.select(split_fields("line")).collect()
    ] == records


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = ["TeamID", *map(str, range(2, 1001))]
    lines_df = read_table(
        spark,
        write_files(tmp_path, {"MTeams.csv": lines, "WTeams.csv": lines[:9]}),
        "raw_lines",
    )
    assert (
        list(to_pandas(lines_df, "file_name", "line_no").line_text) == lines + lines[:9]
    )


def test_reads_spreadsheet_exports_with_bom_and_crlf(spark, tmp_path):
    men = ["\ufeffTeamID,TeamName", "1,First", "1,Renamed"]
    women = ["TeamName,TeamID", "W,2"]
    teams_df = read_table(
        spark,
        write_files(tmp_path, {"MTeams.csv": men, "WTeams.csv": women}, "\r\n"),
        "teams",
    )
    assert sorted(map(tuple, teams_df.collect())) == [
        (1, "Renamed", 1, "M", None, None),
        (2, "W", 2, "W", None, None),
    ]


def test_rejects_team_id_shared_across_genders(spark, tmp_path):
    data_dir = write_files(
        tmp_path,
        {"MTeams.csv": ["TeamID", "1", "2"], "WTeams.csv": ["TeamID", "2", "3"]},
    )
    with pytest.raises(ValueError, match=r"both files have \[2\]"):
        read_table(spark, data_dir, "teams")


def test_rejected_lines_are_quarantined(spark, tmp_path, caplog):
    read_table(
        spark,
        write_files(
            tmp_path, {"MTeams.csv": ["TeamID", "1", "NA"], "WTeams.csv": ["TeamID"]}
        ),
        "teams",
    )
    (line,) = spark.read.parquet(caplog.records[-1].args[-1]).collect()
    assert (line.file_name, line.line_no, line.line_text, line.reason) == (
        "MTeams.csv",
        3,
        "NA",
        "bad_key",
    )


def test_builds_features_directly_from_csv_files(spark, csv_dir, caplog):
    examples = to_pandas(matchups.basic_features(spark, str(csv_dir)), "game_id")
    assert set(zip(examples.league_id, examples.is_men)) == {(1, 1), (2, 0)}
    assert examples.notna().all(axis=None) and examples.team1_ppg.max() > 40
    assert "damaged or incomplete lines" in caplog.text
