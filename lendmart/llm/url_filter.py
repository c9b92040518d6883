"""Classify URLs by rule, falling back to link graph scores, using built-in Spark functions.

Trust propagates from trusted hosts along outlinks as personalised PageRank (TrustRank; Gyöngyi et
al., 2004). Distrust propagates from blocked hosts back along inlinks (Anti-TrustRank; Krishnan and
Raj, 2006). A host is blocked if its distrust reaches a threshold and exceeds its trust.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm.columns import (
    ascii_lower,
    unused_column_name,
    url_host,
    url_path,
    with_struct_fields,
)
from lendmart.llm.runtime import settle
from lendmart.operators.frames import cached, union_all
from lendmart.operators.joins import Salting, lookup_join
from lendmart.operators.skew import shuffle_partitions

ALLOW, BLOCK = "allow", "block"

# Match anchor tags whose href includes a host, and rel values that mark a link as not endorsed.
_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)[^<>]*"""
)
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*=\s*["']?[^"'<>]*\b(?:nofollow|ugc|sponsored)\b"""
# Decimal places used to compare scores. Distrust that rounds to zero cannot block a host.
_DECIMALS = 9


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class LinkPolicy:
    """Seed hosts, propagation settings and blocking threshold for link graph scoring.

    A host is a blocked seed if it equals or is a subdomain of one of ``blocked_hosts``, if a dot- or
    hyphen-delimited token of its name is in ``blocked_words``, or if the rules block all of its pages.
    ``trusted_hosts`` takes precedence. These seeds start with a mass of 1 and have a fixed verdict.
    For any other host, the initial trust is the fraction of its pages that the rules allow.

    Each host retains 1 - ``damping`` of its incoming mass and propagates the rest, until the residual
    trust and distrust are each at most ``tolerance`` times ``block_from``. That product bounds how
    much any score is underestimated, regardless of the number of seeds.
    """

    trusted_hosts: Sequence[str] = ()
    blocked_hosts: Sequence[str] = ()
    blocked_words: Sequence[str] = (
        *("ads", "adult", "bets", "betting", "casino", "escort", "pills"),
        *("poker", "porn", "spam", "viagra", "warez", "xxx"),
    )
    damping: float = 0.85
    tolerance: float = 0.001
    block_from: float = 0.03

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "The mass settles only with a damping below 1 and a tolerance above 0"
            )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], policy: LinkPolicy = LinkPolicy()
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``trust``, ``distrust`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path
    ends at ``?`` or ``#``. Both are empty if ``url`` is null or lacks ``://``. The longest matching
    rule sets the verdict, with ties going to the earliest. If no rule matches, the verdict comes from
    `score_hosts`, which allows hosts by default. Null ``html`` is treated as having no links.
    """
    scores_col = unused_column_name(pages, "_scores")
    hosts = score_hosts(pages, rules, policy)
    score_lookup = hosts.select(
        "host", F.struct("trust", "distrust", "verdict").alias(scores_col)
    )
    rule_results = apply_rules(pages, rules)
    return (
        lookup_join(rule_results, score_lookup, "host", by=["url"])
        .withColumns({name: F.col(scores_col)[name] for name in ("trust", "distrust")})
        .withColumn("verdict", F.coalesce("verdict", F.col(scores_col).verdict))
        .drop(scores_col)
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none)."""
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    rule_matches = [
        F.when(
            _host_in_domains([rule.host]) & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(parsed, F.coalesce(*rule_matches, no_match))


def build_host_graph(pages: DataFrame) -> DataFrame:
    """Return ``origin`` to ``target`` host edges, weighted by the number of linking ``pages``.

    Same-host links and links marked as nofollow, sponsored or user-generated content are excluded.
    """
    tags = F.filter(
        F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 0),
        lambda tag: ~tag.rlike(_NOFOLLOW_PATTERN),
    )
    targets = F.array_distinct(
        F.transform(
            tags, lambda tag: ascii_lower(F.regexp_extract(tag, _LINK_PATTERN, 1))
        )
    )
    return (
        pages.select(
            url_host(F.col("url")).alias("origin"), F.explode(targets).alias("target")
        )
        .filter("origin <> target AND origin <> ''")
        .groupBy("origin", "target")
        .agg(F.count("*").alias("pages"))
    )


def score_hosts(
    pages: DataFrame, rules: Sequence[UrlRule], policy: LinkPolicy = LinkPolicy()
) -> DataFrame:
    """Return ``trust``, ``distrust`` and ``verdict`` for each ``host`` that has a page or an inlink."""
    links = settle(build_host_graph(pages))
    seeds = settle(_build_seeds(apply_rules(pages.select("url"), rules), links, policy))
    edges = links.selectExpr(
        f"stack(2, '{ALLOW}', origin, target, '{BLOCK}', target, origin) AS (walk, host, onward)",
        "pages AS weight",
    )
    active_seeds = seeds.filter("mass > 0")
    abs_tolerance = policy.tolerance * max(policy.block_from, 10**-_DECIMALS)
    contributions = personalised_pagerank(
        edges, active_seeds, policy.damping, abs_tolerance
    )
    scores = (
        contributions.unionByName(seeds.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(
            F.expr(f"coalesce(sum(mass) FILTER (WHERE walk = '{ALLOW}'), 0) AS trust"),
            F.expr(
                f"coalesce(sum(mass) FILTER (WHERE walk = '{BLOCK}'), 0) AS distrust"
            ),
        )
    )
    # Round so that floating-point summation order cannot decide a tie.
    trust = F.round("trust", _DECIMALS)
    distrust = F.round("distrust", _DECIMALS)
    is_blocked = (distrust >= policy.block_from) & (distrust > trust)
    link_verdict = F.when(is_blocked, BLOCK).otherwise(ALLOW)
    verdict = F.when(F.col("mass") == 1, F.col("walk")).otherwise(link_verdict)
    return settle(
        scores.join(seeds, "host").select(*scores.columns, verdict.alias("verdict"))
    )


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return the PageRank ``mass`` contributed per ``walk`` and ``host``, one row per iteration.

    ``edges`` has ``walk``, ``host``, ``onward`` and ``weight``; ``seeds`` has ``walk``, ``host`` and
    ``mass``. Only residual mass is joined to the edges. It is dropped at dangling nodes, which scales
    a walk's scores uniformly compared with teleporting it back to the seeds. Each walk iterates until
    its residual is at most ``tolerance``, regardless of its initial mass, so its scores are
    underestimated by at most ``tolerance`` in total.
    """
    node_keys = ["walk", "host"]
    out_weights = edges.groupBy(*node_keys).agg(F.sum("weight").alias("total"))
    salting = Salting(edges, node_keys)
    transitions = settle(
        salting.join(edges, out_weights).selectExpr(
            *node_keys, "onward", "weight / total AS share"
        )
    )
    join_keys = salting.join_keys
    partitioned = salting.spread(transitions).repartition(
        shuffle_partitions(transitions), *join_keys
    )
    frontiers = [seeds]
    residuals = _total_mass_by_walk(seeds)
    # Partition and sort the edges once, so each iteration shuffles only its frontier and partial sums.
    with cached(partitioned.sortWithinPartitions(*join_keys)) as cached_edges:
        while active_walks := [
            walk for walk, mass in residuals.items() if mass > tolerance
        ]:
            frontier = salting.copied(
                frontiers[-1].filter(F.col("walk").isin(active_walks))
            )
            propagated = cached_edges.join(frontier, join_keys).groupBy(
                "walk", F.col("onward").alias("host")
            )
            frontiers.append(
                settle(
                    propagated.agg(F.expr(f"sum(mass * share) * {damping}D AS mass"))
                )
            )
            residuals = _total_mass_by_walk(frontiers[-1])
    return union_all(frontiers).withColumn("mass", F.col("mass") * (1 - damping))


def _total_mass_by_walk(frontier: DataFrame) -> dict[str, float]:
    return dict(frontier.groupBy("walk").agg(F.sum("mass")).collect())


def _build_seeds(
    rule_results: DataFrame, links: DataFrame, policy: LinkPolicy
) -> DataFrame:
    """Return every known ``host`` with the ``walk`` it seeds and its initial ``mass``, which may be 0."""
    target_hosts = links.select(F.col("target").alias("host"))
    hosts = (
        rule_results.select("host", "path", "verdict")
        .unionByName(target_hosts, allowMissingColumns=True)
        .groupBy("host")
        .agg(
            F.expr(
                f"count_if(verdict = '{ALLOW}') / greatest(count(path), 1) AS allowed"
            ),
            F.expr(
                f"count_if(verdict = '{BLOCK}') = nullif(count(path), 0) AS all_blocked"
            ),
        )
    )
    has_blocked_word = F.arrays_overlap(
        F.split("host", "[.-]"), F.lit(list(policy.blocked_words)).cast("array<string>")
    )
    is_trusted = _host_in_domains(policy.trusted_hosts)
    is_blocked = ~is_trusted & (
        _host_in_domains(policy.blocked_hosts) | has_blocked_word | F.col("all_blocked")
    )
    return hosts.select(
        "host",
        F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("walk"),
        F.when(is_trusted | is_blocked, 1.0).otherwise(F.col("allowed")).alias("mass"),
    )


def _host_in_domains(domains: Sequence[str]) -> Column:
    """Check whether ``host`` equals or is a subdomain of one of ``domains``."""
    if not domains:
        return F.lit(False)
    return F.col("host").rlike(rf"(?:^|\.)(?:{'|'.join(map(re.escape, domains))})\z")
