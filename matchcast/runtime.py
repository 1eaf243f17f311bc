"""Spark session configuration, the shared checkpoint directory and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Key = TypeVar("Key")
Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_THREADS = 16

_shared_dir_lock = threading.Lock()
_settings_lock = threading.Lock()
# Number of active default_settings contexts using each (session, setting) pair.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. All jobs also accept a user-supplied session."""
    builder = SparkSession.builder.appName("matchcast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings where the session has not already set them.

    Contexts may overlap across threads. Each default is reference-counted and unset when its last context exits.
    """
    acquired_settings = []
    try:
        with _settings_lock:
            for name, value in settings.items():
                if is_unset := spark.conf.get(name, None) is None:
                    spark.conf.set(name, value)
                if is_unset or _setting_ref_counts[spark, name]:
                    _setting_ref_counts[spark, name] += 1
                    acquired_settings.append(name)
        yield
    finally:
        with _settings_lock:
            for name in acquired_settings:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


def early_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each query instead of at garbage collection.

    Peak disk usage for a pipeline of materialized steps is then that of its largest step, not the sum of all steps.
    """
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="matchcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows. The data is embedded in the query plan and triggers no Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a high fan-out step, which adaptive query execution would under-partition."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_to_cores(rows: DataFrame) -> DataFrame:
    """Repartition stored rows across all cores before expensive per-row work, if they would use at most half the cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if 2 * rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items, running their Spark jobs concurrently, and return results in input order."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_values_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Mapping[Key, Item]
) -> dict[Key, Result]:
    """Apply :func:`map_concurrently` to the values of a mapping, preserving its keys."""
    return dict(zip(items, map_concurrently(spark, func, items.values())))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps, such as multiple writes, concurrently."""
    return map_concurrently(spark, lambda step: step(), steps)
