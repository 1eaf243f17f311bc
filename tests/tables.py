"""Helpers for building small input tables and reading outputs back without Spark."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matchcast.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(hours: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_game(
    day, winner, winner_score, loser, loser_score, venue="N", **overrides
) -> dict:
    """Build a row for any of the game results tables."""
    return {
        **{
            "league_id": 900,
            "gender": "M",
            "season": 2024,
            "day_num": day,
            "num_ot": 0,
            "reported_at": at(day),
        },
        **{
            "w_team_id": winner,
            "w_score": winner_score,
            "l_team_id": loser,
            "l_score": loser_score,
            "w_loc": venue,
        },
        **overrides,
    }


def make_arrow_table(table_name: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Rows are mappings or tuples of the leading columns. Missing columns are null.
    """
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
        ]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence], base: Path | None = None
) -> Path:
    """Write every table as Parquet, appending the given rows to any in ``base``. Tables in neither are empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        table = make_arrow_table(table_name, tables.get(table_name, []))
        if base:
            table = pa.concat_tables(
                [
                    pq.read_table(base / f"{table_name}.parquet").cast(table.schema),
                    table,
                ]
            )
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return data_dir


def stored(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def to_pandas(df: DataFrame, *keys: str) -> pd.DataFrame:
    """Convert to pandas. If ``keys`` are given, assert that they are unique, then index and sort by them."""
    pdf = df.toArrow().to_pandas()
    if not keys:
        return pdf
    assert not pdf.duplicated(list(keys)).any(), f"repeated {keys}"
    return pdf.set_index(list(keys)).sort_index()


def read_csv_rows(csv_dir: Path) -> list[dict[str, str]]:
    """Read all rows from a directory of CSV files with headers, in file name order."""
    rows = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows
