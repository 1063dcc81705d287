"""URL filtering with allow/block rules, falling back to trust and distrust scores from the host link graph.

Trust is personalized PageRank seeded from trusted hosts. Distrust is personalized PageRank seeded from blocked
hosts on the reversed graph, so it propagates to the hosts that link to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.columns import prevent_inlining
from roadflow.llm.staging import ScratchSpace, configure_session
from roadflow.session import cached, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
# An outbound link is either an absolute href or a hostname following a copyright sign.
_LINK_PATTERN = r"""(?i)href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]++)|(?:&copy;|©)\s*+([\w-]++\.[\w.-]*\w)"""
_LINK_HOST_PATTERN = r"""[^/;©\s]*$"""
_NODE_KEY = ["kind", "host"]
# To limit skew, the links of a high-degree host (a hub) are salted into parts of about this size.
PART_LINKS = 1 << 16


class Rule(NamedTuple):
    """An allow/block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def covers(self, host: Column) -> Column:
        """Check whether ``host`` is the rule's host or one of its subdomains."""
        return (host == self.host) | host.endswith(f".{self.host}")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _url_part(group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(F.col("url").cast("string"), _URL_PATTERN, group), F.lit("")
    )


def _normalize_host(host: Column) -> Column:
    """Strip the userinfo and port, which could otherwise disguise a host as a different graph node."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r":\d*+\z", "")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule. Ties prefer the longer host, then block rules."""
    best_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules,
        key=lambda rule: (
            len(rule.host + rule.path),
            len(rule.host),
            rule.verdict == BLOCK,
        ),
    ):
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = F.when(
            rule.covers(F.col("host")) & F.col("path").startswith(rule.path),
            rule_struct,
        ).otherwise(best_match)
    return best_match


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (``source``, ``target``) host links from ``url`` and ``html``, excluding self-links."""
    link_matches = F.array_distinct(
        F.regexp_extract_all(F.col("html").cast("string"), F.lit(_LINK_PATTERN), 0)
    )
    raw_links = pages.select(
        _normalize_host(_lower_ascii(_url_part(1))).alias("source"),
        F.explode(link_matches).alias("pointer"),
    )
    target = _normalize_host(
        _lower_ascii(F.regexp_extract("pointer", _LINK_HOST_PATTERN, 0))
    )
    return (
        raw_links.select("source", prevent_inlining(target).alias("target"))
        .filter("source not in ('', target)")
        .distinct()
    )


def select_seed_hosts(hosts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Select seed hosts: trusted if a rule allows any path, otherwise blocked if a rule blocks the entire host."""

    def matches_any(rule_subset: list[Rule]) -> Column:
        return reduce(
            Column.__or__,
            (rule.covers(F.col("host")) for rule in rule_subset),
            F.lit(False),
        )

    is_trusted = matches_any([rule for rule in rules if rule.verdict == ALLOW])
    is_blocked = matches_any(
        [rule for rule in rules if rule.verdict == BLOCK and rule.path in ("", "/")]
    )
    seeds = hosts.select(
        "host", F.when(is_trusted, ALLOW).when(is_blocked, BLOCK).alias("verdict")
    )
    return seeds.filter("verdict is not null")


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from ``seeds`` (``host``, ``verdict``).

    Each seed starts with unit mass. In each iteration, a host distributes a ``damping`` fraction of its newly
    received mass evenly among its neighbors, and its score is the cumulative mass received. This equals personalized
    PageRank up to a constant factor, on a scale that does not shrink as the graph grows. Iteration stops when the
    total residual mass is at most ``tolerance``, so each score is underestimated by at most
    ``tolerance * damping / (1 - damping)``, regardless of the number of seeds.

    Links are partitioned once, with hubs salted to limit skew. Each iteration shuffles only the residual mass and
    its partial sums, and writes one table of cumulative scores.
    """
    forward_edges = links.select(
        F.lit(ALLOW).alias("kind"),
        F.col("source").alias("host"),
        F.col("target").alias("to"),
    )
    reverse_edges = links.select(
        F.lit(BLOCK).alias("kind"),
        F.col("target").alias("host"),
        F.col("source").alias("to"),
    )
    edges = forward_edges.unionAll(reverse_edges)
    seed_nodes = seeds.select("verdict", "host").dropna().distinct().toDF(*_NODE_KEY)

    def sum_scores(kind: str) -> Column:
        return F.round(
            F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)), 9
        )

    with ScratchSpace(links.sparkSession) as scratch:
        degrees = scratch.table(
            edges.groupBy(*_NODE_KEY).agg(F.count("*").alias("degree"))
        )
        num_salts = F.ceil(F.col("degree") / PART_LINKS)
        hubs = scratch.table(
            degrees.select(*_NODE_KEY, num_salts.alias("parts")).filter("parts > 1")
        )
        edges = scratch.table(
            edges.join(degrees, _NODE_KEY).withColumn(
                "part", F.pmod(F.xxhash64("to"), num_salts)
            )
        )
        grouped_edges = edges.repartition(*_NODE_KEY, "part").groupBy(
            *_NODE_KEY, "part", "degree"
        )
        scores = scratch.table(
            seed_nodes.withColumns({"mass": F.lit(1.0), "score": F.lit(1.0)})
        )
        with cached(grouped_edges.agg(F.collect_list("to").alias("to"))) as adjacency:
            while (scores.agg(F.sum("mass")).first()[0] or 0) > tolerance:
                frontier = scores.filter("mass > 0").join(hubs, _NODE_KEY, "left")
                frontier = frontier.select(
                    *_NODE_KEY,
                    "mass",
                    F.expr("explode(sequence(0L, nvl(parts, 1) - 1)) AS part"),
                )
                contribution = damping * F.col("mass") / F.col("degree")
                messages = adjacency.join(frontier, [*_NODE_KEY, "part"]).select(
                    "kind", F.explode("to"), contribution, contribution
                )
                grouped_scores = (
                    scores.withColumn("mass", F.lit(0.0))
                    .unionAll(messages)
                    .groupBy(*_NODE_KEY)
                )
                scores = scratch.table(
                    grouped_scores.agg(
                        F.sum("mass").alias("mass"), F.sum("score").alias("score")
                    )
                )
        return materialize(
            scores.groupBy("host").agg(
                sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust")
            )
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    seeds: DataFrame | None = None,
    threshold: float = 0.1,
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased.
    The path then runs to ``?``, ``#`` or the end. The longest matching rule determines the verdict. If none matches,
    a page is blocked when its host's distrust exceeds its trust by more than ``threshold``. Seeds come from
    ``select_seed_hosts`` and the optional ``seeds`` table, which can be of any size.

    A URL that is null or lacks ``://`` gets an empty host and path and zero scores, and is allowed. Null HTML has no
    links. Duplicate pages do not increase link weights, and each gets its own output row. Scores are keyed by host
    without userinfo or port. URLs and pages are never truncated. Empty input produces empty output.
    """
    configure_session(pages.sparkSession)
    parsed_urls = pages.select(
        "page_id", _lower_ascii(_url_part(1)).alias("host"), _url_part(2).alias("path")
    )
    parsed_urls = parsed_urls.withColumn("site", _normalize_host(F.col("host")))
    with ScratchSpace(pages.sparkSession) as scratch:
        links = scratch.table(extract_host_links(pages))
        all_seeds = select_seed_hosts(
            parsed_urls.selectExpr("site AS host").unionAll(links.select("target")),
            rules,
        )
        if seeds is not None:
            all_seeds = all_seeds.unionAll(
                seeds.select(_normalize_host(_lower_ascii(F.col("host"))), "verdict")
            )
        scores = compute_host_scores(links, all_seeds)

    scored_urls = parsed_urls.join(
        scores.withColumnRenamed("host", "site"), "site", "left"
    ).fillna(0.0, ["trust", "distrust"])
    urls_with_rules = scored_urls.withColumn("ruling", _longest_matching_rule(rules))
    fallback_verdict = F.when(
        F.col("distrust") - F.col("trust") > threshold, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("ruling.verdict", fallback_verdict).alias("verdict")
    return urls_with_rules.select(
        "page_id", "host", "path", "ruling.rule", verdict, "trust", "distrust"
    )
