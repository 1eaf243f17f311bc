"""Mix sources to target weights using systematic sampling.

Each source gets a target word count, which determines the expected number of copies of each of its documents.
Expected copies are accumulated per source from a random offset, and a document is emitted once for every integer
its interval of the cumulative sum crosses. Its copy count is therefore always the expected value rounded up or down.
Documents are sorted by size, so a source deviates from its target by at most the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm import documents
from matchcast.llm.documents import DOC_KEY
from matchcast.llm.groups import lookup
from matchcast.operators.ordering import with_row_numbers, running_totals
from matchcast.runtime import materialize, create_small_df

Weights = Mapping[str | None, float] | Sequence[float]

# Expected copies are summed in fixed point (multiples of 1 / UNIT), so results do not depend on summation order.
UNIT = 1 << 20


def mixing_plan(
    docs: DataFrame,
    weights: Weights = (5, 2, 1),
    total_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each document's key, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and words ``taken``.

    Sizes are in words. A budget of ``total_share`` times the corpus size is split across sources by weight. Each is
    capped at ``max_epochs`` times its own size, and the excess is redistributed. ``weights`` is either a mapping from
    source to weight (0 if unlisted) or a sequence that is cycled over the sources in code point order.

    Null is treated as a separate source and sorts last. Null or blank texts have size 0 and get no copies. Ties in
    size are broken by a hash of the id, so results are deterministic. Duplicate rows are counted and returned once,
    and rows without an id are dropped. Empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_epochs) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, share or number of epochs."
        )
    word_count = (
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size")
    )
    doc_sizes = (
        documents.texts(docs, F.col("source").cast("string"))
        .select(*DOC_KEY, "source", word_count)
        .distinct()
    )
    # The pool column is a non-null key for the source, with the null source sorting last.
    doc_sizes = materialize(
        doc_sizes.selectExpr("*", "coalesce('+' || source, '~') AS pool")
    )
    sources = materialize(
        doc_sizes.groupBy("pool", "source").agg(F.sum("size").alias("source_size"))
    )
    targets = materialize(
        _allocate_word_targets(
            _assign_weights(sources, weights), total_share, max_epochs
        )
    )

    expected_expr = (
        f"if(size = 0, 0, bigint(round(target / source_size * {UNIT}))) AS expected"
    )
    with_expected = lookup(doc_sizes, targets, ["pool"]).selectExpr(
        "*", expected_expr, f"xxhash64(doc_id, {seed}) AS draw"
    )
    cumulative = running_totals(
        materialize(with_expected), ["pool"], ["size", "draw", *DOC_KEY], ["expected"]
    )
    start_expr = f"(expected_before + pmod(xxhash64(pool, {seed}), {UNIT}))"
    copies_expr = (
        f"({start_expr} + expected) DIV {UNIT} - {start_expr} DIV {UNIT} AS copies"
    )
    plan = cumulative.selectExpr(
        *DOC_KEY, "source", "size", "source_size", "target", copies_expr
    )
    return plan.selectExpr("*", "copies * size AS taken")


def mixed(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, by its copy count in the :func:`mixing_plan`."""
    rows = documents.wrap_rows(docs).selectExpr(
        "*", "struct(string(row.source) AS source) AS origin"
    )
    copy_counts = plan.filter("copies > 0").selectExpr(
        *DOC_KEY, "struct(source) AS origin", "copies"
    )
    sampled = rows.dropDuplicates([*DOC_KEY, "origin"]).join(
        copy_counts, [*DOC_KEY, "origin"]
    )
    return sampled.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    sources = sources.withColumn("corpus", F.lit(0))
    if isinstance(weights, Mapping):
        weights_df = create_small_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return (
            sources.join(F.broadcast(weights_df), F.expr("source <=> name"), "left")
            .drop("name")
            .fillna({"weight": 0})
        )
    cycled_weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
    return with_row_numbers(sources, ["corpus"], ["pool"], "rank").withColumn(
        "weight", cycled_weight
    )


def _allocate_word_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, up to each source's cap, using non-iterative water-filling.

    Sources hit their caps in order of size per unit weight. Assuming the first k are capped gives a words-per-weight
    rate for the rest. Any wrong k underestimates that rate, so the maximum over all k is the true value.
    """
    active_sources = sources.filter("weight > 0").selectExpr(
        "*", "source_size / weight AS room"
    )
    cumulative = running_totals(
        active_sources, ["corpus"], ["room", "pool"], ["source_size", "weight"]
    )
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    remaining_budget = F.lit(float(budget)) - F.col("source_size_before") * float(
        max_epochs
    )
    words_per_weight = (
        cumulative.agg(
            F.max(
                F.try_divide(remaining_budget, F.expr("weight_total - weight_before"))
            )
        ).first()[0]
        or 0.0
    )
    target = F.least(
        F.col("weight") * words_per_weight, F.col("source_size") * float(max_epochs)
    )
    return sources.select("pool", "source_size", target.alias("target"))
