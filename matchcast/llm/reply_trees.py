"""Find the highest-scoring root-to-leaf paths in reply trees using pointer-jumping self-joins.

After ``k`` joins, each message holds its ancestor ``2**k`` levels up and the cumulative score along that path, which
is used to rank the leaves. The same jump tables, applied from longest to shortest, then list the ancestors of each
selected leaf. The join count is logarithmic in the depth, rows stay narrow, and no tree has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions import named_exprs
from matchcast.llm.documents import split_by_ids
from matchcast.llm.groups import detect_skewed_groups, lookup
from matchcast.llm.turns import deduplicate_turns, with_positions
from matchcast.operators.ordering import with_row_numbers
from matchcast.runtime import materialize, union_all

MESSAGE_KEY = ["tree_id", "message_id"]

# Up to this many branches, Spark applies the top-k limit within each task before the shuffle.
_MAX_TOP_BRANCHES = 1000

_Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def as_reply_chains(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert conversations (see :mod:`.turns`) to messages and links, with each turn replying to the previous one."""
    turns = deduplicate_turns(conversations)
    positions = materialize(with_positions(turns.select("conv_id", "turn")))
    parents = positions.selectExpr(
        "conv_id", "position + 1 AS position", "turn AS parent_id"
    )
    links = (
        positions.join(parents, ["conv_id", "position"], "left")
        .drop("position")
        .withColumn("score", F.lit(0.0))
    )
    column_mapping = dict(zip(["conv_id", "turn"], MESSAGE_KEY))
    return turns.withColumnsRenamed(column_mapping), links.withColumnsRenamed(
        column_mapping
    )


def best_paths(links: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return one row per message on each of a tree's top ``branches`` paths, or on all paths if ``None``.

    ``links`` has an integer ``tree_id``, and a ``message_id``, ``parent_id`` and ``score``. The result has
    ``tree_id``, the path's rank ``branch`` and mean ``score``, and the 1-based ``position`` of each ``message_id``.
    Ties in score are broken by the longer path, then by the smaller leaf id.

    A message whose parent is null or missing is a root. Messages in or below a cycle, or without an id, are excluded.
    Null and NaN scores count as 0. Duplicate rows for a message are merged using the minimum parent and maximum score.
    """
    typed_links = links.selectExpr(
        "bigint(tree_id) AS tree_id", "message_id", "parent_id", "score"
    )
    agg_exprs = named_exprs(
        up="min(parent_id)",
        total="max(coalesce(nanvl(double(score), 0D), 0D))",
        depth="1L",
    )
    nodes = materialize(
        typed_links.dropna(subset=MESSAGE_KEY).groupBy(*MESSAGE_KEY).agg(*agg_exprs)
    )
    # An ancestor can only become a hot join key in a very large tree.
    join = lookup if detect_skewed_groups(nodes, ["tree_id"]).large else DataFrame.join
    resolved, jump_tables = _resolve_ancestors(nodes, join)
    parents = nodes.selectExpr("tree_id", "up AS message_id").distinct()
    leaves = resolved.join(parents, MESSAGE_KEY, "left_anti")
    paths = materialize(
        _rank_branches(
            leaves.selectExpr(
                *MESSAGE_KEY, "total / depth AS score", "depth AS position"
            ),
            branches,
        )
    )
    return _expand_paths(paths, jump_tables, join).select(
        "tree_id", "branch", "score", "position", "message_id"
    )


def _resolve_ancestors(
    nodes: DataFrame, join: _Join
) -> tuple[DataFrame, list[DataFrame]]:
    """Return messages that reach a root, with ``depth`` and ``total`` score, and jump tables for 1, 2, 4, ... hops."""
    n_nodes, jump_tables = nodes.count(), []
    resolved = [nodes.filter("up IS NULL")]
    pending = nodes.filter("up IS NOT NULL")
    # In a tree, each join resolves at least one more message. If none resolves, the rest are in or below a cycle.
    prev_n_pending = None
    while (n_pending := pending.count()) and n_pending != prev_n_pending:
        jump_tables.append(pending.select(*MESSAGE_KEY, "up"))
        state = union_all([*resolved, pending])
        if 2 * n_pending < n_nodes:
            state, _ = split_by_ids(state, pending, "tree_id")
        ancestors = state.selectExpr(
            "tree_id",
            "message_id AS up",
            "up AS further",
            "total AS more",
            "depth AS higher",
        )
        updated = join(pending, ancestors, ["tree_id", "up"], "left").selectExpr(
            *MESSAGE_KEY,
            "further AS up",
            "total + coalesce(more, 0) AS total",
            "depth + coalesce(higher, 0) AS depth",
        )
        updated = materialize(updated)
        prev_n_pending = n_pending
        resolved.append(updated.filter("up IS NULL"))
        pending = updated.filter("up IS NOT NULL")
    return union_all(resolved), jump_tables


def _rank_branches(leaves: DataFrame, branches: int | None) -> DataFrame:
    sort_cols = [F.desc("score"), F.desc("position"), "message_id"]
    if branches is not None and branches <= _MAX_TOP_BRANCHES:
        ranked = leaves.withColumn(
            "branch",
            F.row_number().over(Window.partitionBy("tree_id").orderBy(*sort_cols)),
        )
    else:
        ranked = with_row_numbers(leaves, ["tree_id"], sort_cols, "branch")
    top_branches = (
        ranked if branches is None else ranked.filter(F.col("branch") <= branches)
    )
    return top_branches.withColumn("branch", F.col("branch").cast("long"))


def _expand_paths(
    leaves: DataFrame, jump_tables: Sequence[DataFrame], join: _Join
) -> DataFrame:
    """Expand each leaf into the messages on its path.

    Every distance from a leaf is a unique sum of distinct powers of two, so each message appears exactly once per path.
    """
    path_dfs = [leaves]
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        sources = union_all(path_dfs).filter(f"position > {2**level}")
        ancestors = join(sources, jump_table, MESSAGE_KEY, "inner").withColumn(
            "position", F.col("position") - 2**level
        )
        path_dfs.append(
            materialize(
                ancestors.drop("message_id").withColumnRenamed("up", "message_id")
            )
        )
    return union_all(path_dfs)
