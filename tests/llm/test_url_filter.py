"""Test URL rules against handwritten cases, and trust propagation against an exact linear solve."""

from itertools import pairwise

import numpy as np
import pytest

from lendmart.llm import jobs
from lendmart.llm.url_filter import LinkPolicy, build_host_graph, classify_urls
from tests.compare import rows_of, sorted_rows
from tests.llm.corpus import write_corpus_table, table, with_conflicting_columns

# All URLs are fake test data.
CASES = {
    "https://Shop.COM/x?q=/en/": ("shop.com", "/x", "com/", "allow"),
    "http://a.example.com/en/1#top": (
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x://net/fr/://b/\nc": ("net", "/fr/://b/\nc", "net/fr/", "block"),
    "http://É.net/es/": ("É.net", "/es/", "net/es/", "block"),
    "http://É.net/es": ("É.net", "/es", None, "allow"),
    "http://a.net\n/es/": ("a.net\n", "/es/", None, "allow"),
    "http://lucky-casino.org/": ("lucky-casino.org", "/", None, "block"),
    "http://lucky-casino.com/": ("lucky-casino.com", "/", "com/", "allow"),
    "example.com/en/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}

LINKS = {
    "good.test": ["news.test", "wiki.test"],
    "news.test": ["wiki.test", "bad.test"],
    "wiki.test": ["good.test"],
    "farm.test": ["bad.test", "good.test"],
    "feeder.test": ["farm.test"],
    "bad.test": ["victim.test"],
    "victim.test": [],
}


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    rows = [(page_id, url, None) for page_id, url in enumerate(CASES)] + [
        (None, None, "")
    ] * 2
    actual_df = jobs.url_verdicts(
        spark, write_corpus_table(spark, tmp_path, "pages", rows)
    )
    expected = [(page_id, *CASES[url]) for page_id, url, _ in rows]
    assert sorted((row[:5] for row in rows_of(actual_df)), key=str) == sorted(
        expected, key=str
    )


def test_host_graph_counts_only_followable_external_links(spark):
    html = """<A class=x HREF = 'HTTPS://B.test/1'>b</A> <a href="//b.test?2">b</a>
        <a href=http://c.test>c</a> <a href="/local">own</a> <a href="http://a.test/">own</a>
        <a href="http://d.test" rel="ugc nofollow">d</a> <link href="http://e.test">
        <a data-href="http://f.test">f</a>"""
    pages_df = table(
        spark, "pages", [(1, "http://a.test/", html), (2, "http://a.test/2", html[:45])]
    )
    assert sorted_rows(build_host_graph(pages_df)) == [
        ("a.test", "b.test", 2),
        ("a.test", "c.test", 1),
    ]


def test_trust_propagates_forward_and_distrust_backward(harsh):
    hosts = list(LINKS)
    rows = [
        (
            page_id,
            f"http://{host}/",
            "".join(f'<a href="http://{dst}/">x</a>' for dst in LINKS[host]),
        )
        for page_id, host in enumerate(hosts)
    ]
    policy = LinkPolicy(["good.test"], ["bad.test"], damping=0.6, tolerance=0.002)
    rows_by_host = {
        r.host: r
        for r in classify_urls(
            with_conflicting_columns(table(harsh, "pages", rows)), [], policy
        ).collect()
    }

    adjacency = np.array(
        [[dst in LINKS[host] for dst in hosts] for host in hosts], float
    )
    for score_col, weights, seed in (
        ("trust", adjacency, "good.test"),
        ("distrust", adjacency.T, "bad.test"),
    ):
        transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
        seed_vector = np.eye(len(hosts))[hosts.index(seed)]
        exact = np.linalg.solve(
            np.eye(len(hosts)) - 0.6 * transition_matrix.T, 0.4 * seed_vector
        )
        assert [rows_by_host[host][score_col] for host in hosts] == pytest.approx(
            exact, abs=0.004
        )
    blocked_hosts = {host for host in hosts if rows_by_host[host].verdict == "block"}
    assert blocked_hosts == {"bad.test", "farm.test", "feeder.test"}


def test_unrelated_trusted_seeds_do_not_stop_distrust_propagation_early(spark):
    chain = ["bad.test", "one.test", "two.test", "three.test"]
    rows = [
        (0, f"http://{host}/", f'<a href="http://{dst}/">x</a>')
        for dst, host in pairwise(chain)
    ]
    rows += [(0, "http://bad.test/", "")]
    rows += [(page_id, f"http://{page_id}.good.test/", "") for page_id in range(2000)]
    classified_df = classify_urls(
        table(spark, "pages", rows), [], LinkPolicy(["good.test"], ["bad.test"])
    )
    assert {
        row.host for row in classified_df.filter("verdict = 'block'").collect()
    } == set(chain)


def test_unrelated_blocked_seeds_do_not_stop_distrust_propagation_early(spark):
    # All hosts are fake test data.
    chain = ["casino.test", "one.test", "two.test", "three.test"]
    rows = [
        (0, f"http://{host}/", f'<a href="http://{dst}/">x</a>')
        for dst, host in pairwise(chain)
    ]
    rows += [(page_id, f"http://{page_id}.casino.org/", "") for page_id in range(2000)]
    rows_by_host = {
        row.host: row
        for row in classify_urls(table(spark, "pages", rows), []).collect()
    }
    assert [rows_by_host[host].distrust for host in chain[1:]] == pytest.approx(
        [0.1275, 0.108375, 0.09211875]
    )
    assert {rows_by_host[host].verdict for host in chain[1:]} == {"block"}


@pytest.mark.parametrize("options", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_rejects_non_converging_policy(options):
    with pytest.raises(ValueError, match="settles"):
        LinkPolicy(**options)
