"""Live standings that handle late and duplicate game reports."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchcast.functions import named_exprs
from matchcast.operators.games import (
    GAME_ORDER,
    LEAGUE_SEASON_KEYS,
    TEAM_SEASON_KEYS,
    explode_sides,
    with_points,
)
from matchcast.operators.records import build_record_aggs
from matchcast.sources.season_folders import SeasonTable
from matchcast.streaming.live_table import LiveTable

# Deduplication key: reports that match on these columns refer to the same game.
GAME_KEY = [*LEAGUE_SEASON_KEYS, *GAME_ORDER]

SCHEMA = (
    "league_id bigint, season int, team_id bigint, games bigint, wins bigint, losses bigint, "
    "points_for bigint, points_against bigint, win_pct double, last_reported_at timestamp"
)


class LiveStandings(LiveTable):
    """Maintains each team's season totals over deduplicated games, without rereading earlier reports."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.standings = SeasonTable(spark, f"{folder}/standings", SCHEMA)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # Only a game's first report counts towards the totals, but any duplicate can advance last_reported_at.
        first_reports = (
            _deduplicate_within_batches(stream_df.select(*GAME_KEY))
            .dropDuplicates()
            .selectExpr("*", "1L AS counts")
        )
        all_reports = stream_df.selectExpr(*GAME_KEY, "reported_at", "0L AS counts")
        team_games = with_points(
            explode_sides(
                all_reports.unionByName(first_reports, allowMissingColumns=True)
            )
        )
        agg_exprs = named_exprs(
            **build_record_aggs(weight="counts"), last_reported_at="max(reported_at)"
        )
        return (
            team_games.groupBy(*TEAM_SEASON_KEYS)
            .agg(*agg_exprs)
            .selectExpr("*", "wins / games AS win_pct")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.standings.upsert(batch_df, TEAM_SEASON_KEYS)

    def read(self) -> DataFrame:
        return self.standings.read()


def _deduplicate_within_batches(games: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to limit skew: streaming deduplication sends all copies of a row to one task."""

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return games.mapInArrow(drop_duplicates, games.schema)
