"""Data skew handling: detect groups too large for one task so that they can be salted or processed separately.

Results are exact on either code path. Group sizes only affect how the work is partitioned, so
estimates are sufficient.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.runtime import default_settings, create_small_df, task_count

# Session config for the row count above which a group is large. One task sorts the default in a few seconds.
LARGE_GROUP_SETTING = "spark.matchcast.largeGroupRows"
LARGE_GROUP_ROWS = 1_000_000
# Session config for the target rows per task when repartitioning by group key.
TASK_ROWS_SETTING = "spark.matchcast.taskRows"
TASK_ROWS = 150_000

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_ROW_BYTES = 1024
MAX_BROADCAST_BYTES = 32 * 2**20

# Expected sample size for a group at the threshold, which estimates its size to within about 5%.
_ROWS_PER_ESTIMATE = 400
# Approximate number of salts per task across all large groups. This bounds replication of the lookup table's rows.
_SALTS_PER_TASK = 4
# A map task that only scans and shuffles gets this many times the rows of a task that processes them.
_TASKS_PER_SPLIT = 6

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SizedGroups:
    """Rows grouped by ``keys``, with estimated row counts for each ``large`` group and in total."""

    rows: DataFrame
    keys: list[str]
    large: dict[tuple, float]
    size: float = 0.0

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], threshold: int | None = None
    ) -> SizedGroups:
        """Sample the key columns in one scan to find groups above ``threshold`` or the session's threshold.

        The large keys are broadcast, so their number is capped. Groups beyond the cap are smaller and treated as regular.
        """
        session_threshold = int(
            df.sparkSession.conf.get(LARGE_GROUP_SETTING, str(LARGE_GROUP_ROWS))
        )
        threshold = (
            session_threshold
            if threshold is None
            else min(session_threshold, threshold)
        )
        fraction = min(1.0, _ROWS_PER_ESTIMATE / max(threshold, 1))
        sample = df.select(*keys).sample(fraction=fraction, seed=0)
        counts = sample.groupingSets([keys, []], *keys).agg(
            F.count("*").alias("count"), F.grouping_id().alias("_all")
        )
        candidates = counts.filter(
            (F.col("count") > threshold * fraction) | (F.col("_all") > 0)
        )
        top_counts = [
            row[:-1]
            for row in candidates.orderBy(F.desc("_all"), F.desc("count")).take(
                1 + MAX_BROADCAST_ROWS
            )
        ]
        total = top_counts[0][-1] if top_counts else 0
        largest = top_counts[1:]
        if largest:
            log.info(
                "Found %d large groups by %s; the largest is %s",
                len(largest),
                keys,
                largest[0][:-1],
            )
        return cls(
            df,
            list(keys),
            {tuple(key): count / fraction for *key, count in largest},
            total / fraction,
        )

    def dealt(self, df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Repartition ``df`` by ``keys`` (default: the group keys), sizing partitions from the measured row count.

        AQE sizes partitions by compressed bytes, which would give one task millions of narrow rows to sort.
        """
        return df.repartition(
            *([self._tasks] if self._tasks else []), *(keys or self.keys)
        )

    def bounded_splits(self) -> AbstractContextManager[None]:
        """Return a context manager that limits the rows per input split, as far as row groups allow.

        A map task buffers its whole split when shuffling to many partitions, and Spark sizes splits by compressed bytes.
        """
        spark = self.rows.sparkSession
        num_splits = math.ceil((self._tasks or 0) / _TASKS_PER_SPLIT)
        needs_more_splits = num_splits > spark.sparkContext.defaultParallelism
        return default_settings(
            spark,
            (
                {"spark.sql.files.minPartitionNum": str(num_splits)}
                if needs_more_splits
                else {}
            ),
        )

    def split(self, above: float = 0) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of regular groups and the rows of large groups (``None`` if there are no large groups).

        With ``above``, only groups of more than that many rows count as large.
        """
        large_keys = [key for key, size in self.large.items() if size > above]
        if not large_keys:
            return self.rows, None
        return self._match(self.rows, large_keys, "left_anti"), self._match(
            self.rows, large_keys, "left_semi"
        )

    def lookup(
        self, table: DataFrame, how: str = "inner", broadcast: bool = True
    ) -> DataFrame:
        """Join the rows to a lookup table with one row per key. Large groups are salted in proportion to their size.

        ``broadcast=False`` forces a sort-merge join, however small the table's files are.
        """

        def join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
            if broadcast:
                return left.join(right, keys, how)
            return (self.dealt(left, keys) if self._tasks else left).join(
                right.hint("merge"), keys, how
            )

        if not self.large:
            return join(self.rows, table, self.keys)
        num_tasks = task_count(table.sparkSession)
        total = sum(self.large.values())
        task_fractions = {
            key: min(1.0, _SALTS_PER_TASK * size / total)
            for key, size in self.large.items()
        }
        salt_counts = [
            (*key, math.ceil(num_tasks * fraction))
            for key, fraction in task_fractions.items()
        ]
        salt_counts_df = F.broadcast(self._listed(salt_counts, "_salts int"))
        # Salt by input partition id, which spreads exact duplicates and is stable across task retries.
        salted = self.rows.join(salt_counts_df, self.keys, "left").selectExpr(
            *self.rows.columns, "spark_partition_id() % coalesce(_salts, 1) AS _salt"
        )
        replicated = table.join(salt_counts_df, self.keys, "left").selectExpr(
            *table.columns, "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
        )
        return join(salted, replicated, [*self.keys, "_salt"]).drop("_salt")

    def flagged(self, name: str) -> DataFrame:
        """Return all rows with a boolean column ``name`` that is true for rows in large groups."""
        flags = F.broadcast(
            self._listed([(*key, True) for key in self.large], f"{name} boolean")
        )
        return self.rows.join(flags, self.keys, "left").select(
            *self.rows.columns, F.col(name).isNotNull().alias(name)
        )

    def with_rows(self, df: DataFrame) -> SizedGroups:
        """Reuse the size estimates for ``df``, assuming it has the same row count and large groups."""
        return SizedGroups(df, self.keys, self.large, self.size)

    @cached_property
    def _tasks(self) -> int | None:
        """The number of tasks required, or ``None`` if Spark's default parallelism is sufficient."""
        spark = self.rows.sparkSession
        required_tasks = math.ceil(
            self.size / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
        )
        default_tasks = min(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        return required_tasks if required_tasks > default_tasks else None

    def _match(self, df: DataFrame, groups: Iterable[tuple], how: str) -> DataFrame:
        return df.join(F.broadcast(self._listed(groups)), self.keys, how).select(
            *df.columns
        )

    def _listed(self, groups: Iterable[tuple], *extra_fields: str) -> DataFrame:
        schema = ", ".join(
            [self.rows.select(*self.keys).schema.toNullable().toDDL(), *extra_fields]
        )
        return create_small_df(self.rows.sparkSession, groups, schema)


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary with one row per group, using a broadcast join if it is small and salting otherwise.

    Spark cannot tell at planning time that an aggregate of a huge table is tiny, and would shuffle ``df`` first.
    """
    if (local_summary := collect_if_small(summary)) is None:
        return SizedGroups.measure(df, keys).lookup(summary, how)
    return df.join(F.broadcast(local_summary), list(keys), how)


def collect_if_small(summary: DataFrame) -> DataFrame | None:
    """Collect ``summary`` into a local relation that needs no job to read, or return ``None`` if too large to broadcast."""
    # Replace oversized rows with null on the executors so that the collected data is also bounded in bytes.
    row = F.struct("*")
    bounded = summary.select(
        F.when(F.octet_length(F.to_json(row)) <= MAX_BROADCAST_ROW_BYTES, row).alias(
            "row"
        )
    )
    collected = bounded.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if (
        len(collected) > MAX_BROADCAST_ROWS
        or collected.nbytes > MAX_BROADCAST_BYTES
        or collected["row"].null_count
    ):
        return None
    return summary.sparkSession.createDataFrame(collected, bounded.schema).select(
        "row.*"
    )
