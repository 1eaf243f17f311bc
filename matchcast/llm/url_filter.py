"""Filter pages using allow/block rules and trust propagation over the host link graph.

Rules classify matching pages and provide seed scores for their hosts. Trust propagates forward along links via
personalised PageRank, since good hosts rarely link to bad ones. Distrust propagates backward, since linking to bad
hosts is suspicious. A page with no matching rule inherits its host's verdict: blocked if distrust exceeds trust by
more than a threshold plus an allowance for baseline distrust. The module uses only DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions import named_exprs
from matchcast.llm.groups import detect_skewed_groups, lookup, with_group_totals
from matchcast.runtime import materialize

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# HTML comments and scripts are matched only to skip the links inside them.
_LINK_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


class Rule(NamedTuple):
    """An allow/block rule matching pages on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    listed_hosts: DataFrame | None = None,
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    background_factor: float = 2.0,
) -> DataFrame:
    """Return each ``page_id`` with its ``host``, ``path``, ``rule``, ``verdict`` and host ``trust`` and ``distrust``.

    The longest matching rule takes precedence, with block rules winning ties. The fallbacks are ``listed_hosts``
    (a ``host``/``verdict`` table of any size) and then the link graph. A host's seed scores are the fractions of its
    pages allowed and blocked by the rules or the list. A listed host with no pages gets a seed score of 1.

    When many hosts are blocked, other hosts accumulate distrust by linking to them. The effective threshold is
    therefore ``threshold`` plus ``background_factor`` times the 25th percentile of distrust among unseeded hosts.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is allowed.
    Null HTML has no links. Each input row produces one output row, including duplicates and null ids. Other
    columns are ignored, URLs and pages have no length limit, and empty input returns no rows.
    """
    if any(rule.verdict not in ("allow", "block") or not rule.host for rule in rules):
        raise ValueError("A rule names a host, and its verdict is allow or block.")
    parsed_df = pages.select(
        "page_id", _host().alias("host"), _url_part(2).alias("path")
    )
    verdicts_df = materialize(
        parsed_df.select("*", _longest_matching_rule(rules).alias("ruling")).select(
            *parsed_df.columns, "ruling.*"
        )
    )
    host_verdicts_df = verdicts_df.select("host", "verdict")
    if listed_hosts is not None:
        host_lookup = listed_hosts.filter("verdict IN ('allow', 'block')").groupBy(
            _ascii_lower(F.col("host")).alias("host")
        )
        host_lookup = materialize(host_lookup.agg(F.max("verdict").alias("listed")))
        verdicts_df = lookup(verdicts_df, host_lookup, ["host"], "left")
        verdicts_df = materialize(
            verdicts_df.withColumn("verdict", F.coalesce("verdict", "listed"))
        )
        host_verdicts_df = verdicts_df.select("host", "verdict").union(
            host_lookup.join(verdicts_df.select("host").distinct(), "host", "left_anti")
        )

    seed_exprs = named_exprs(
        trust="count_if(verdict = 'allow') / count(*)",
        distrust="count_if(verdict = 'block') / count(*)",
    )
    seeds = host_verdicts_df.filter("host != ''").groupBy("host").agg(*seed_exprs)
    scores = propagate_trust(extract_host_links(pages), seeds, damping, tolerance)
    scored_df = lookup(verdicts_df, scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    effective_threshold = threshold + background_factor * _baseline_distrust(
        seeds, scores
    )
    graph_verdict = F.when(
        F.col("distrust") - F.col("trust") > effective_threshold, "block"
    ).otherwise("allow")
    verdict = F.coalesce("verdict", graph_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``(source, target)`` edges of the host link graph, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN), 1)
    )
    links = pages.select(_host().alias("source"), F.explode(targets).alias("target"))
    links = links.withColumn("target", _ascii_lower(F.col("target")))
    return links.filter("source != '' AND target NOT IN ('', source)").distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``trust`` and ``distrust`` for each ``host`` with a nonzero score, given seeds with the same columns.

    A score is the host's seed plus ``damping`` times its incoming contributions, with each host dividing its score
    evenly across its links. This is personalised PageRank in units of one seed's restart mass, so thresholds are
    independent of graph size. Both score types are updated in the same iterations, which propagate only deltas
    until the residual mass is at most ``tolerance`` per type. This also bounds the error of each score.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must lie from 0 to below 1, and the tolerance above 0."
        )
    edges_expr = "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, next)"
    edges = with_group_totals(
        materialize(links).selectExpr(edges_expr), ["kind", "host"], degree=F.count("*")
    )
    edges = detect_skewed_groups(materialize(edges), ["kind", "host"])

    state_df = seeds.unpivot("host", ["trust", "distrust"], "kind", "score").filter(
        "score > 0"
    )
    state_df = materialize(
        state_df.selectExpr("kind", "host", "score", "score AS gain")
    )
    # Error bound: each iteration propagates at most `damping` times the deltas, all of which could reach one host.
    residual = (F.sum("gain") * damping / (1 - damping)).alias("outstanding")
    while (
        not state_df.groupBy("kind")
        .agg(residual)
        .filter(F.col("outstanding") > tolerance)
        .isEmpty()
    ):
        contribution = F.col("gain") * damping / F.col("degree")
        contributions_df = edges.lookup(state_df.filter("gain > 0")).select(
            "kind", "next", contribution, contribution
        )
        grouped = (
            state_df.withColumn("gain", F.lit(0.0))
            .union(contributions_df)
            .groupBy("kind", "host")
        )
        state_df = materialize(
            grouped.agg(F.sum("score").alias("score"), F.sum("gain").alias("gain"))
        )
    score_exprs = [
        F.expr(f"sum(if(kind = '{kind}', score, 0)) AS {kind}")
        for kind in ("trust", "distrust")
    ]
    return materialize(state_df.groupBy("host").agg(*score_exprs))


def _baseline_distrust(seeds: DataFrame, scores: DataFrame) -> float:
    """Return the 25th percentile of distrust among unseeded hosts with pages, which is robust to link farms."""
    unseeded_df = (
        seeds.filter("trust + distrust = 0").select("host").join(scores, "host", "left")
    )
    return (
        unseeded_df.agg(
            F.expr("percentile_approx(coalesce(distrust, 0), 0.25)")
        ).first()[0]
        or 0.0
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest rule matching the ``host`` and ``path`` columns, or null."""
    match_exprs = [
        F.when(
            F.concat(F.lit("."), "host").endswith(_ascii_lower(F.lit(f".{host}")))
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _url_part(group_idx: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PATTERN, group_idx), F.lit(""))


def _host() -> Column:
    return _ascii_lower(_url_part(1))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
