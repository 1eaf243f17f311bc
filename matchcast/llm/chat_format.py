"""Format the best paths of reply trees as training texts with a loss mask, using only built-in Spark functions.

All control tokens start with ``<|``. Every ``<|`` in a role or text is escaped with a trailing backslash, so a
message cannot inject tokens to end its turn or impersonate another role. The escaping is fully reversible.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.documents import sanitize_text
from matchcast.llm.groups import detect_skewed_groups, lookup
from matchcast.llm.reply_trees import MESSAGE_KEY, as_reply_chains, best_paths
from matchcast.runtime import union_all

_GUARD = "<|"
_ESCAPED_GUARD = "<|\\"
_ESCAPED_NEWLINE = "<|/"
_CONTROL_TOKEN_PATTERN = r"<\|\w+\|>"
_ROW_KEY = ["tree_id", "branch", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, rendered as ``turn_start + role + role_end + text + turn_end``. Defaults to ChatML."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"

    def __post_init__(self):
        patterns = {
            "turn_start": _CONTROL_TOKEN_PATTERN,
            "role_end": f"({_CONTROL_TOKEN_PATTERN}|\n)\n*",
            "turn_end": f"{_CONTROL_TOKEN_PATTERN}\n*",
        }
        if invalid_fields := [
            name
            for name, pattern in patterns.items()
            if not re.fullmatch(pattern, getattr(self, name))
        ]:
            raise ValueError(
                f"{invalid_fields} must be control strings like <|name|>; the ends may have line breaks"
            )
        if len({delimiter.strip() for delimiter in vars(self).values()}) < len(
            patterns
        ):
            raise ValueError("A template needs three different marks")


def format_conversations(conversations: DataFrame, **options) -> DataFrame:
    """Apply :func:`format_reply_trees` to linear conversations (see :mod:`.turns`), each as a single-path tree."""
    return format_reply_trees(
        *as_reply_chains(conversations), **options
    ).withColumnRenamed("tree_id", "conv_id")


def format_reply_trees(
    messages: DataFrame,
    links: DataFrame | None = None,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Format each path from :func:`.reply_trees.best_paths` as one conversation.

    ``messages`` requires ``tree_id``, ``message_id``, ``role`` and ``text``, plus ``parent_id`` and ``score`` unless
    ``links`` is passed separately. The result has ``tree_id``, ``branch``, ``score``, ``n_turns``, ``text`` and
    ``loss_spans``: the zero-based ``start`` and ``length``, in code points, of each message from ``loss_roles``.
    Each path is one row unless ``turns_per_row`` splits it into chunks, whose texts concatenate in ``part`` order.

    Null roles and texts become empty strings, and texts are never truncated. Messages are deduplicated by keeping
    the first row ordered by role and text. Other columns are ignored, and empty input produces empty output.
    """
    paths = best_paths(messages if links is None else links, branches)
    part = F.expr(f"(position - 1) DIV {int(turns_per_row)}" if turns_per_row else "0L")
    joined_dfs = _join_messages(paths.withColumn("part", part), messages)
    return union_all(
        _assemble_conversations(turns, template, loss_roles) for turns in joined_dfs
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into the original, unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(template.turn_start) + 1)),
            _quote_regex(template.role_end),
            2,
        )
        role = F.replace(parts[0], F.lit(_ESCAPED_NEWLINE), F.lit("\n"))
        return F.struct(
            _unescape(role).alias("role"), _unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, _quote_regex(template.turn_end)), ""), parse_turn
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped text of each loss span in a formatted conversation."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(F.substr(text, span["start"] + 1, span["length"])),
    )


def _join_messages(paths: DataFrame, messages: DataFrame) -> list[DataFrame]:
    """Join each message's role and text onto ``paths`` as the ``said`` struct, returning one or two DataFrames.

    Non-skewed trees need a single shuffle by tree id, and conversation assembly reuses that partitioning.
    Skewed trees are joined on the message key, with salting for messages that appear on very many paths.
    """
    content = F.struct(
        sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    ).alias("said")
    texts = messages.select(
        F.col("tree_id").cast("long").alias("tree_id"), "message_id", content
    ).dropna(subset=MESSAGE_KEY)
    non_skewed, skewed = detect_skewed_groups(
        paths.unionByName(texts, allowMissingColumns=True), ["tree_id"]
    ).split()
    with_content = non_skewed.repartition("tree_id").withColumn(
        "said", F.min("said").over(Window.partitionBy(*MESSAGE_KEY))
    )
    joined_dfs = [with_content.dropna(subset=["branch", "said"])]
    if skewed is not None:
        deduplicated = (
            skewed.filter("branch IS NULL")
            .groupBy(*MESSAGE_KEY)
            .agg(F.min("said").alias("said"))
        )
        joined_dfs.append(
            lookup(
                skewed.filter("branch IS NOT NULL").drop("said"),
                deduplicated,
                MESSAGE_KEY,
            )
        )
    return joined_dfs


def _assemble_conversations(
    path_messages: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    role = F.replace(_escape(F.col("said.role")), F.lit("\n"), F.lit(_ESCAPED_NEWLINE))
    body = _escape(F.col("said.text"))
    turn = F.concat(
        F.lit(template.turn_start),
        role,
        F.lit(template.role_end),
        body,
        F.lit(template.turn_end),
    )
    span_length = F.when(F.col("said.role").isin(*loss_roles), F.length(body))
    turns = path_messages.select(
        *_ROW_KEY, "score", "position", turn.alias("turn"), span_length.alias("length")
    )
    span_end = F.sum(F.length("turn")).over(
        Window.partitionBy(*_ROW_KEY).orderBy("position")
    ) - len(template.turn_end)
    span = F.when(
        F.col("length").isNotNull(),
        F.struct((span_end - F.col("length")).cast("int").alias("start"), "length"),
    )
    sorted_turns = F.expr(
        "sort_array(collect_list(struct(position, turn, span))) AS turns"
    )
    conversations = (
        turns.withColumn("span", span)
        .groupBy(*_ROW_KEY)
        .agg(F.max("score").alias("score"), sorted_turns)
    )
    return conversations.selectExpr(
        *[*_ROW_KEY, "score", "bigint(size(turns)) AS n_turns"],
        *[
            "array_join(turns.turn, '') AS text",
            "array_compact(turns.span) AS loss_spans",
        ],
    )


def _escape(text: Column) -> Column:
    return F.replace(text, F.lit(_GUARD), F.lit(_ESCAPED_GUARD))


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit(_ESCAPED_GUARD), F.lit(_GUARD))


def _quote_regex(literal: str) -> str:
    return f"\\Q{literal}\\E"
