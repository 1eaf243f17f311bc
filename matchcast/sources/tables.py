"""Read input tables from a data directory using their declared schemas.

A data directory contains ``<table>.parquet`` for each table, as a file or a directory of files. It may
instead contain one delivery of men's and women's CSV files, which is read as two leagues.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast.runtime import materialize, resolve_output_dir, create_small_df
from matchcast.sources import deliveries, files, sinks
from matchcast.sources.layouts import LAYOUTS
from matchcast.sources.schemas import SCHEMAS

# CSV file family to fall back on when a table is not available as Parquet.
CSV_FAMILIES = {
    "teams": "Teams",
    "regular_results": "RegularSeasonCompactResults",
    "sided_games": "RegularSeasonCompactResults",
    "box_scores": "RegularSeasonDetailedResults",
    "team_conferences": "TeamConferences",
    "tourney_seeds": "TourneySeeds",
    "tourney_slots": "TourneySlots",
    "tourney_results": "TourneyCompactResults",
}

# Deduplication keys by table. If several CSV lines share a key, the last one is kept.
_KEYS = {
    "teams": ["team_id"],
    "team_conferences": ["league_id", "season", "team_id"],
    "tourney_seeds": ["league_id", "season", "team_id"],
    "tourney_slots": ["league_id", "season", "slot_code"],
}
_NON_NULL_COLUMNS = [
    "gender",
    "day_num",
    "w_score",
    "l_score",
    "slot_code",
    "strong_seed",
    "weak_seed",
]
_SIDED_COLUMN_RENAMES = {
    "w_team_id": "team1_id",
    "l_team_id": "team2_id",
    "w_score": "team1_score",
    "l_score": "team2_score",
}

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet, falling back to CSV. Raise ``FileNotFoundError`` if neither is available."""
    path = f"{data_dir}/{name}.parquet"
    if files.exists(spark, path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    if name == "raw_lines":
        return deliveries.read_lines(spark, deliveries.find_files(spark, data_dir))
    if name not in CSV_FAMILIES:
        raise FileNotFoundError(f"{data_dir} has no {name}.parquet")
    available_files = deliveries.find_files(spark, data_dir)
    required_files = LAYOUTS[CSV_FAMILIES[name]].file_names
    paths = {
        file: available_files[file]
        for file in required_files
        if file in available_files and files.is_readable(spark, available_files[file])
    }
    if missing_files := [file for file in required_files if file not in paths]:
        raise FileNotFoundError(
            f"{data_dir} has neither {name}.parquet nor a readable {' and '.join(missing_files)}"
        )
    return _from_csv(deliveries.read_lines(spark, paths), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order requested."""
    return [read_table(spark, data_dir, name) for name in names]


def read_submissions(
    spark: SparkSession, data_dir: str, forecasts_path: str | None = None
) -> DataFrame:
    """Read the ``submissions`` table or, if given, an ``ID,Pred`` CSV file or directory (e.g. forecast job output)."""
    if forecasts_path is None:
        return read_table(spark, data_dir, "submissions")
    forecasts = spark.read.csv(
        forecasts_path, "ID string, Pred double", header=True, enforceSchema=False
    )
    return forecasts.selectExpr(
        "ID AS matchup_id", "Pred AS pred", "timestamp(NULL) AS uploaded_at"
    )


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`.deliveries.build_inventory` on a data directory. For CSV input, empty files are included."""
    lines = read_table(spark, data_dir, "raw_lines")
    if not files.exists(spark, f"{data_dir}/raw_lines.parquet"):
        file_rows = [
            (deliveries.FOLDER_DROP_ID, name)
            for name in deliveries.find_files(spark, data_dir)
        ]
        files_df = create_small_df(spark, file_rows, "drop_id bigint, file_name string")
        lines = lines.unionByName(files_df, allowMissingColumns=True)
    return deliveries.build_inventory(lines)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, picking up new files as they arrive in its directory."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{data_dir} has no {name}.parquet")
    # The streaming file source requires a directory or a glob, so use a glob for single-file tables.
    return reader.parquet(
        path if files.is_dir(spark, path) else f"{data_dir}/{{{name}}}.parquet"
    )


def _from_csv(lines: DataFrame, name: str) -> DataFrame:
    family = CSV_FAMILIES[name]
    parsed_df = materialize(deliveries.parse_lines(lines, [family]))
    required_cols = [
        column for column in _NON_NULL_COLUMNS if column in parsed_df.columns
    ]
    valid_df = (
        deliveries.select_family_records(parsed_df, family)
        .dropna(subset=required_cols)
        .selectExpr("*", "if(startswith(file_name, 'M'), 1L, 2L) AS league_id")
        .selectExpr("*", "shiftleft(league_id, 32) + line_no AS game_id")
    )
    if invalid_count := parsed_df.count() - valid_df.count():
        path = resolve_output_dir(lines.sparkSession, "quarantine")
        invalid_df = parsed_df.join(valid_df, deliveries.LINE_KEY, "left_anti").select(
            *deliveries.LINE_KEY, "reason"
        )
        sinks.write_parquet(
            lines.join(
                invalid_df.fillna({"reason": "missing_value"}), deliveries.LINE_KEY
            ),
            path,
        )
        log.warning(
            "Skipped %d damaged or incomplete lines of the %s files; they are in %s",
            invalid_count,
            family,
            path,
        )
    if name == "teams":
        _validate_unique_team_ids(valid_df)
    if name in _KEYS:
        valid_df = deliveries.get_latest_records(valid_df, _KEYS[name])
    if name == "sided_games":
        valid_df = valid_df.withColumnsRenamed(_SIDED_COLUMN_RENAMES)
    return valid_df.to(StructType.fromDDL(SCHEMAS[name]))


def _validate_unique_team_ids(teams: DataFrame) -> None:
    """Raise if the two leagues share a team ID, since matchup IDs and lookups identify a team by its ID alone."""
    league_counts = teams.groupBy("team_id").agg(
        F.count_distinct("league_id").alias("leagues")
    )
    if duplicate_ids := [
        row.team_id
        for row in league_counts.filter("leagues > 1").orderBy("team_id").take(5)
    ]:
        raise ValueError(
            f"The men's and the women's teams need different ids, but both files have {duplicate_ids}"
        )
