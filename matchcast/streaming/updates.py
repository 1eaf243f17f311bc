"""Track the current version of each corrected game from a change stream that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators.corrections import GAME_KEY
from matchcast.sources.update_log import UpdateLog
from matchcast.streaming.live_table import LiveTable


class LiveUpdates(LiveTable):
    """Maintains the latest update per game. Deletes are kept as tombstones so a stale upsert cannot restore a game."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = UpdateLog(spark, folder)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.record(batch_df)

    def read(self) -> DataFrame:
        return self.log.decisions.read().selectExpr(
            *GAME_KEY,
            "update_id",
            "change_type = 'delete' AS deleted",
            *[
                f"if(change_type = 'delete', NULL, {name}) AS {name}"
                for name in ("w_team_id", "w_score", "l_score")
            ],
        )
