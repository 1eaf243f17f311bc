"""Test URL rules on known cases and trust propagation against a direct solution of the PageRank equations."""

import random
import re

import numpy as np
import pytest

from matchcast.llm.queries import URL_RULES
from matchcast.llm.url_filter import (
    Rule,
    extract_host_links,
    classify_pages,
    propagate_trust,
)
from matchcast.runtime import create_small_df
from tests.llm.corpus import index_by_key, with_clashing_columns


def pages(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


def make_html_links(*hosts):
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def test_parses_urls_and_applies_longest_matching_rule(spark, capsys):
    cases = {
        "https://A.Example.NET/en/x?q=/de/#top": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://bare.net?/": ("bare.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "://É.org/fr/\nb://c": ("É.org", "/fr/\nb://c", "org/fr/", "allow"),
        "http://example.com/de/"
        + "x"
        * 100_000: ("example.com", "/de/" + "x" * 100_000, "example.com/de/", "block"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    result_df = classify_pages(
        pages(spark, [*rows, rows[-1], (None, None, "")]), URL_RULES
    )
    assert [row[1:5] for row in result_df.orderBy("page_id").collect()] == [
        cases[None],
        *cases.values(),
        cases[None],
    ]
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = (
        "<A class=x HREF = 'HTTP://B.test/x'><a href=//c.test><a href='/local'><a href='https://a.test/self'>"
        f"<!-- {make_html_links('comment.test')} --><script>{make_html_links('script.test')}</script><link href='//style.test'>"
        f"<a data-href='//data.test'>{make_html_links('b.test')}{'<a ' * 50_000}"
    )
    edges = extract_host_links(
        pages(spark, [(1, "http://a.test/", html), (2, None, html)])
    ).collect()
    assert sorted(edges) == [("a.test", "b.test"), ("a.test", "c.test")]


def test_scores_solve_the_pagerank_equations(spark):
    rng, num_hosts = random.Random(1), 300
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(400)} | {
        (host, 0) for host in range(1, num_hosts)
    }
    seeds = np.zeros((num_hosts, 2))
    seeds[[5, 6], 0], seeds[[0, 9], 1] = 1.0, 0.5
    links_df = create_small_df(
        spark, [map(str, edge) for edge in edges], "source string, target string"
    )
    seed_rows = [(str(host), *scores) for host, scores in enumerate(seeds)]
    scores_df = propagate_trust(
        links_df,
        create_small_df(spark, seed_rows, "host string, trust double, distrust double"),
        0.4,
        1e-3,
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in scores_df.collect():
        actual[int(host)] = scores

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for column, matrix in enumerate([adjacency, adjacency.T]):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        assert actual[:, column] == pytest.approx(
            np.linalg.solve(np.eye(num_hosts) - 0.4 * transition.T, seeds[:, column]),
            abs=2e-3,
        )


def test_small_distrust_contributions_accumulate(spark):
    # The link farm is synthetic test data.
    farm_hosts = [f"farm{i}" for i in range(1000)]
    outlinks = {"hub": farm_hosts, "bad": [], **dict.fromkeys(farm_hosts, ["bad"])}
    rows = [
        (page_id, f"https://{host}/", make_html_links(*targets))
        for page_id, (host, targets) in enumerate(outlinks.items())
    ]
    hub = index_by_key(
        classify_pages(pages(spark, rows), [Rule("block", "bad")]), "host"
    )["hub"]
    assert (hub.verdict, hub.distrust) == ("block", pytest.approx(0.85**2))


def test_hosts_without_a_rule_are_classified_by_their_links(spark):
    outlinks = {"bad": ["victim"], "victim": [], "shill": ["bad"], "far": ["shill"]}
    outlinks |= {"listed": [], "news": ["listed"], "library": ["news"]}
    rows = [
        (
            page_id,
            f"https://{name}.test/",
            make_html_links(*[f"{target}.test" for target in targets]),
        )
        for page_id, (name, targets) in enumerate(outlinks.items())
    ]
    blocklist_df = create_small_df(
        spark, [("LISTED.test", "block"), (None, None)], "host string, verdict string"
    )
    rules = [Rule("block", "bad.test"), Rule("allow", "library.test")]
    by_host = index_by_key(
        classify_pages(pages(spark, rows), rules, blocklist_df), "host"
    )
    blocked = {
        host.removesuffix(".test")
        for host, row in by_host.items()
        if row.verdict == "block"
    }
    assert blocked == {"bad", "listed", "shill", "far"}
    assert (
        by_host["far.test"].distrust == pytest.approx(0.85**2)
        and by_host["far.test"].rule is None
    )


def test_tolerance_prevents_false_positives_when_many_hosts_are_blocked(spark):
    # The hosts and the link farm are synthetic test data.
    rng = random.Random(2)
    hosts = [f"h{i}.{'test' if i % 5 else 'net'}" for i in range(200)]
    outlinks = {host: rng.sample(hosts, 5) for host in hosts} | {
        "farm.test": hosts[::5]
    }
    rows = [
        (page_id, f"https://{host}/", make_html_links(*targets))
        for page_id, (host, targets) in enumerate(outlinks.items())
    ]
    unmatched = (
        classify_pages(pages(spark, rows), [Rule("block", "net")], tolerance=20)
        .where("rule IS NULL")
        .collect()
    )
    assert [row.host for row in unmatched if row.verdict == "block"] == ["farm.test"]
    # The distrust threshold alone would have blocked over 90% of these hosts.
    assert sum(row.distrust > 0.5 for row in unmatched) > 0.9 * len(unmatched)


def test_empty_input_without_rules_returns_no_rows(spark):
    assert classify_pages(pages(spark, []), []).collect() == []
