"""Sinks that publish CSV, Parquet and JSON to stable paths, replacing the output on each rerun.

A rerun writes to a staging path and then swaps the result into place, so a failed run never
corrupts existing output. Nothing is deleted: replaced outputs are archived in ``_previous``.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from matchcast.runtime import map_concurrently
from matchcast.sources import files

# Use standard CSV quoting and disable trimming so that any string round-trips unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

log = logging.getLogger(__name__)


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Write to ``path`` using ``write_fn``. If the path exists, stage the new output and archive the old one."""
    log.info("Writing %s", path)
    if not files.exists(spark, path):
        write_fn(path)
        return
    parent_dir, name = posixpath.split(path)
    versioned_name = (
        f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    staging_path = posixpath.join(parent_dir, "_staged", versioned_name)
    write_fn(staging_path)
    files.move(spark, path, posixpath.join(parent_dir, "_previous", versioned_name))
    files.move(spark, staging_path, path)


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a directory of CSV files with headers and read it back. Nested columns are serialized as JSON.

    If the DataFrame is sorted, ordering the part files by name preserves its sort order.
    """
    spark = rows.sparkSession
    nested_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    serialized_df = rows.withColumns({name: F.to_json(name) for name in nested_cols})
    publish(
        spark,
        path,
        serialized_df.write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv,
    )
    return read_csv(spark, path, serialized_df.schema).select(
        *[_quote_identifier(name) for name in serialized_df.columns]
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV output written by :func:`write_csv`."""
    # Unquoted empty fields are always null. A Unicode noncharacter as nullValue preserves quoted empty strings.
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine="true", nullValue="\uffff")
        .csv(path)
    )


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Publish each table as CSV to ``<output_dir>/<name>`` and return DataFrames that read them back."""
    written_dfs = map_concurrently(
        spark, lambda name: write_csv(tables[name], f"{output_dir}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


def write_summary(summary: DataFrame, path: str) -> None:
    """Publish a small table (e.g. one row per model) as a single CSV file."""
    write_csv(summary.coalesce(1), path)


def write_summaries(
    spark: SparkSession, summaries: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Publish each summary to ``<output_dir>/<name>`` using :func:`write_summary`."""
    map_concurrently(
        spark,
        lambda name: write_summary(summaries[name], f"{output_dir}/{name}"),
        summaries,
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a Parquet table and read it back."""
    spark = rows.sparkSession
    publish(spark, path, rows.write.partitionBy(*partition_by).parquet)
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .select(*[_quote_identifier(name) for name in rows.columns])
    )


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Publish a small text file."""
    publish(spark, path, lambda target: files.write_text(spark, target, text))


def write_json(spark: SparkSession, content: object, path: str) -> None:
    """Publish settings, weights or run metadata as a single JSON file."""
    write_text(spark, json.dumps(content, indent=2) + "\n", path)


def write_forecasts(
    forecasts: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Publish matchup forecasts as CSV with the header ``ID,Pred`` and read them back.

    Set ``single_file`` if an upload form requires one file. It writes from one task, so it only suits a few leagues.
    """
    submission_df = forecasts.selectExpr("matchup_id AS ID", "pred AS Pred")
    return write_csv(
        submission_df.repartition(1) if single_file else submission_df, path
    ).toDF("matchup_id", "pred")


def write_forecasts_by_gender(forecasts: DataFrame, path: str) -> DataFrame:
    """Publish forecasts like :func:`write_forecasts`, partitioned into ``gender=<gender>`` directories."""
    written_df = write_csv(
        forecasts.selectExpr("matchup_id AS ID", "pred AS Pred", "gender"),
        path,
        ["gender"],
    )
    # Spark reads an empty partition value back as null.
    return written_df.selectExpr(
        "coalesce(gender, '') AS gender", "ID AS matchup_id", "Pred AS pred"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
