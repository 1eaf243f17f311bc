"""Running totals and row numbers over groups that are too large for one task.

A window function shuffles an entire group to one task. This module splits each group into consecutive slices
instead, sorts each slice independently, and then adds the totals of the preceding slices as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions import named_exprs
from matchcast.operators.skew import join_summary
from matchcast.runtime import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    slice_by: str | None = None,
) -> DataFrame:
    """Add ``<col>_before`` (sum over the group's preceding rows) and ``<col>_total`` (group sum) per value column.

    ``keys`` define the group and must not be null. By default, slices are equal-sized range partitions
    that Spark finds by sampling, so they are balanced for any distribution. Only groups that span
    multiple slices need offsets, which limits the broadcast to two rows per partition boundary.

    To use existing slices instead, set ``slice_by`` to a column that is non-decreasing along ``order_by``.
    In that case, the offsets are broadcast only if there are few enough of them.
    """
    sliced = partitioned = df
    if slice_by is None:
        slice_by = "_slice"
        # Sampled range boundaries are non-deterministic, so materialize the slices before reading them twice.
        sliced = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                slice_by, F.spark_partition_id()
            )
        )
        num_partitions = sliced.rdd.getNumPartitions()
        if num_partitions <= 1:
            # The data fits in one partition. coalesce(1) tells the planner so, which avoids the window's shuffle.
            return with_window_totals(
                sliced.drop(slice_by).coalesce(1), keys, order_by, value_cols
            )
        partitioned = sliced.repartitionById(num_partitions, slice_by)

    local_totals = with_window_totals(
        partitioned, [*keys, slice_by], order_by, value_cols
    )
    offsets = _compute_slice_offsets(sliced, keys, value_cols, slice_by)
    join_keys = [*keys, slice_by]
    if sliced is df:
        joined = join_summary(local_totals, offsets, join_keys, "left")
    else:
        joined = local_totals.join(F.broadcast(offsets), join_keys, "left")
    total_cols = [
        f"{name}_{suffix}" for suffix in ("before", "total") for name in value_cols
    ]
    return joined.selectExpr(
        *df.columns,
        *[f"{name} + coalesce(_more_{name}, 0) AS {name}" for name in total_cols],
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    slice_by: str | None = None,
) -> DataFrame:
    """Add consecutive, 1-based row numbers within each group as ``output_col``."""
    counted = running_totals(
        df.withColumn("_rows", F.lit(1)), keys, order_by, ["_rows"], slice_by
    )
    return counted.selectExpr(*df.columns, f"_rows_before + 1 AS {output_col}")


def with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute :func:`running_totals` with a plain window, for groups that are known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[
            (F.sum(name).over(running_window) - F.col(name)).alias(f"{name}_before")
            for name in value_cols
        ],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in value_cols],
    )


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], value_cols: Sequence[str], slice_by: str
) -> DataFrame:
    """For each slice of a multi-slice group, sum the value columns over the preceding slices and over all other slices."""
    slice_totals = sliced.groupBy(*keys, slice_by).agg(
        *named_exprs(_parts="1", **{name: f"sum({name})" for name in value_cols})
    )
    split_groups = with_window_totals(
        slice_totals, keys, [slice_by], ["_parts", *value_cols]
    ).filter("_parts_total > 1")
    return split_groups.selectExpr(
        *keys,
        slice_by,
        *[f"{name}_before AS _more_{name}_before" for name in value_cols],
        *[f"{name}_total - {name} AS _more_{name}_total" for name in value_cols],
    )
