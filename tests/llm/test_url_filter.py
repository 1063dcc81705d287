import numpy as np
import pytest

from roadflow.llm.queries import URL_RULES
from roadflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host_links,
    compute_host_scores,
    classify_urls,
)
from tests.llm.corpus import as_multiset

# All hosts and pages in these tests are fictitious.
PAGES_SCHEMA = "page_id long, url string, html string"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.NET/en/1?q=/x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://example.com/de/x": ("example.com", "/de/x", "example.com/de/", BLOCK),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        "x?u=ftp://É.org/fr/a\nb://c": ("É.org", "/fr/a\nb://c", "org/fr/", ALLOW),
        "http://u@a.net:80/": ("u@a.net:80", "/", None, BLOCK),
        "http://a.net:80@b.com/": ("a.net:80@b.com", "/", None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(i, url, None) for i, url in enumerate(cases)]
    pages = spark.createDataFrame([*rows, rows[0]], PAGES_SCHEMA).selectExpr(
        "*", "1 as host", "2 as verdict", "3 as trust"
    )
    expected = [(i, *parts) for i, parts in enumerate(cases.values())]
    classified_df = classify_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert as_multiset(classified_df) == as_multiset([*expected, expected[0]])


def test_extracts_links_from_absolute_urls_and_copyright_notices(spark):
    html = """<a href="/own"> <A HREF='HTTPS://B.test/x'> <a href=//c.test> <a href="http://a.test/"> &copy; d.test."""
    pages = spark.createDataFrame(
        [(1, "http://a.test/", html), (2, None, html), (3, "http://e.test", None)],
        PAGES_SCHEMA,
    )
    assert as_multiset(extract_host_links(pages)) == as_multiset(
        [("a.test", "b.test"), ("a.test", "c.test"), ("a.test", "d.test")]
    )


def test_host_scores_match_exact_pagerank_solution(spark, monkeypatch):
    monkeypatch.setattr("roadflow.llm.url_filter.PART_LINKS", 1)
    edges = [(0, 1), (0, 2), (1, 2), (2, 0), (2, 3), (4, 3), (4, 1), (5, 4)]
    links = spark.createDataFrame(
        [(str(a), str(b)) for a, b in edges], "source string, target string"
    )
    seeds = spark.createDataFrame(
        [("0", ALLOW), ("3", BLOCK)], "host string, verdict string"
    )
    scores = {
        int(row.host): row
        for row in compute_host_scores(
            links, seeds, damping=0.4, tolerance=1e-3
        ).collect()
    }
    adjacency = np.zeros((6, 6))
    adjacency[tuple(zip(*edges))] = 1
    for name, matrix, seed in (("trust", adjacency, 0), ("distrust", adjacency.T, 3)):
        transition_matrix = matrix / np.maximum(matrix.sum(1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(6) - 0.4 * transition_matrix.T, np.eye(6)[seed]
        )
        assert [scores[host][name] for host in range(6)] == pytest.approx(
            expected, abs=2e-3
        )


def test_blocks_hosts_linking_to_blocked_host_unless_trust_outweighs_distrust(spark):
    links = {
        "good.org": "vouched.com",
        "vouched.com": "bad.net",
        "farm.com": "bad.net",
        "feeder.com": "farm.com",
    }
    rows = [
        (i, f"http://{host}/", f'<a href="http://{target}/">')
        for i, (host, target) in enumerate(links.items())
    ]
    pages = spark.createDataFrame(
        [*rows, (8, "http://alone.com/", ""), (9, "http://listed.com/", "")],
        PAGES_SCHEMA,
    )
    blocklist_df = spark.createDataFrame(
        [("Listed.com", BLOCK)], "host string, verdict string"
    )
    blocked_hosts = {
        row.host
        for row in classify_urls(pages, URL_RULES, blocklist_df).collect()
        if row.verdict == BLOCK
    }
    assert blocked_hosts == {"farm.com", "feeder.com", "listed.com"}


def test_unrelated_seed_hosts_do_not_affect_verdicts_or_scores(spark):
    linked_rows = [
        (1, "http://a.com/", '<a href="http://b.com/">'),
        (2, "http://b.com/", '<a href="http://spam.net/">'),
    ]
    unrelated_rows = [(i, f"http://host{i}.org/", "") for i in range(3, 2003)]
    for rows in (linked_rows, linked_rows + unrelated_rows):
        classified_df = classify_urls(
            spark.createDataFrame(rows, PAGES_SCHEMA), URL_RULES
        ).filter("page_id < 3")
        expected = [("a.com", BLOCK, 0.7225), ("b.com", BLOCK, 0.85)]
        assert as_multiset(
            classified_df.select("host", "verdict", "distrust")
        ) == as_multiset(expected)


def test_empty_input(spark):
    assert (
        classify_urls(spark.createDataFrame([], PAGES_SCHEMA), URL_RULES).collect()
        == []
    )


def test_breaks_rule_ties_by_host_length_then_block_and_handles_long_inputs(spark):
    rules = [
        Rule(ALLOW, "a.test"),
        Rule(BLOCK, "test", "/x/"),
        Rule(BLOCK, "b.test"),
        Rule(ALLOW, "b.test"),
    ]
    long_page = (
        3,
        f"http://{'c' * 300_000}.com/{'x' * 300_000}",
        "<p>words</p>" * 200_000 + '<a href="//bad.net:8080">',
    )
    pages = spark.createDataFrame(
        [(1, "http://a.test/x/", ""), (2, "http://b.test/", ""), long_page],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(pages, [*rules, Rule(BLOCK, "net")]).selectExpr(
        "page_id", "length(path)", "rule", "verdict"
    )
    assert as_multiset(classified_df) == as_multiset(
        [(1, 3, "a.test/", ALLOW), (2, 1, "b.test/", BLOCK), (3, 300_001, None, BLOCK)]
    )
