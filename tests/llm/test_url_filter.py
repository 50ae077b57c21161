"""Test URL rules and host reputation. All hosts and outcomes are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import url_filter
from shelfcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    beta_lower_bound,
    filter_urls,
    host_reputation,
)
from tests.llm.support import PYTHON_OPERATORS, with_conflicting_columns
from tests.support import make_df, get_physical_plan

PAGES = "page_id BIGINT, url STRING"
OUTCOMES = "url STRING, bad BOOLEAN"
RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "spam.test", "/fine"),
]


def make_outcomes_df(spark, counts):
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_total) in counts.items()
        for i in range(n_total)
    ]
    return make_df(
        spark, [*rows, ("http://unknown.test/", None), (None, False)], OUTCOMES
    )


def test_rules_handle_edge_case_urls_without_outcomes(spark):
    expected = {
        "HTTPS://WWW.Example.ORG/es/1?q=/x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
        "a://É.net/b://c\nd": ("É.net", "/b://c\nd", None, ALLOW),
        f"http://{'a.' * 30_000}org/{'p' * 99_999}": (
            "a." * 30_000 + "org",
            "/" + "p" * 99_999,
            "org/",
            ALLOW,
        ),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, [*enumerate(expected)] * 2, PAGES)
    )
    result_df = filter_urls(pages_df, make_df(spark, [], OUTCOMES), RULES)
    assert not [
        name for name in PYTHON_OPERATORS if name in get_physical_plan(result_df)
    ]
    assert [row[1:5] for row in result_df.orderBy("page_id").collect()] == [
        row for row in expected.values() for _ in "12"
    ]
    assert filter_urls(pages_df.limit(0), make_df(spark, [], OUTCOMES)).collect() == []


def test_reputation_pools_sibling_hosts_and_requires_evidence(
    spark, too_large_to_broadcast
):
    counts = {f"h{i}.spam.test": (17 + i % 4, 20) for i in range(30)}
    counts |= {f"h{i}.site{i % 9}.test": (i % 4, 20) for i in range(300)}
    counts |= {
        "unlucky.site0.test": (2, 2),
        "rotten.site1.test": (190, 200),
        "honest.spam.test": (2, 200),
    }
    expected = {
        "http://h0.spam.test/": BLOCK,
        "http://h0.spam.test/fine": ALLOW,
        "http://user@unseen.spam.test:8080/": BLOCK,
        "http://honest.spam.test/": ALLOW,
        "http://unlucky.site0.test/": ALLOW,
        "http://rotten.site1.test/": BLOCK,
        "http://unseen.site1.test/": ALLOW,
        "http://unseen.example/": ALLOW,
    }
    urls = [*expected, *["http://h0.spam.test/"] * 600]
    result_df = filter_urls(
        make_df(spark, enumerate(urls), PAGES), make_outcomes_df(spark, counts), RULES
    )
    assert [row.verdict for row in result_df.orderBy("page_id").collect()] == [
        expected[url] for url in urls
    ]


def test_recovers_prior_strength_and_host_hierarchy(spark):
    rng = np.random.default_rng(5)
    counts = {
        f"h{i}.shop.co.uk": (rng.binomial(30, rng.beta(4, 16)), 30) for i in range(600)
    }
    hosts_df = make_df(
        spark, [("new.shop.co.uk",), ("10.0.0.1:80",), ("localhost",)], "host STRING"
    )
    rows = {
        row.host: row
        for row in host_reputation(hosts_df, make_outcomes_df(spark, counts))
        .where("n_pages > 0")
        .collect()
    }
    suffixes = {row.domain: row.suffix for row in rows.values()}
    assert suffixes == {"shop.co.uk": "co.uk", "10.0.0.1": "", "localhost": "localhost"}
    assert (rows["new.shop.co.uk"].alpha, rows["new.shop.co.uk"].beta) == pytest.approx(
        (4, 16), rel=0.25
    )


def test_posterior_matches_recursive_host_tree_traversal(spark, monkeypatch):
    strengths = {"domain": 7.0, "suffix": 12.0, "": 30.0}
    monkeypatch.setattr(
        url_filter, "_prior_strength", lambda _, parent: strengths["".join(parent)]
    )
    counts = {
        f"h{n}.site{n % 5}.{('test', 'example')[n % 2]}": (n * n % (n + 2), n + 1)
        for n in range(25)
    }

    def discount(evidence, node):
        strength = [30.0, 12.0, 7.0][node.count(".")]
        return evidence * strength / (strength + evidence[1])

    def get_children(node):
        names = {host.split(".", depth)[-1] for host in counts for depth in range(3)}
        return [name for name in names if name.partition(".")[2] == node]

    def sum_subtree(node):
        return sum(
            (discount(sum_subtree(child), child) for child in get_children(node)),
            np.array(counts.get(node, (0, 0))),
        )

    def compute_prior(node):
        parent = node.partition(".")[2]
        sibling_evidence = [
            discount(sum_subtree(child), child)
            for child in get_children(parent)
            if child != node
        ]
        return discount(
            sum(
                sibling_evidence, compute_prior(parent) if parent else np.array([1, 2])
            ),
            node,
        )

    labelled_df = make_outcomes_df(spark, counts).dropna()
    rows = host_reputation(make_df(spark, [], "host STRING"), labelled_df).collect()
    assert {row.host: [row.alpha, row.alpha + row.beta] for row in rows} == {
        host: pytest.approx(list(sum_subtree(host) + compute_prior(host)))
        for host in counts
    }


def test_beta_lower_bound_matches_sampling_and_is_conservative_for_small_shapes(spark):
    shapes = [
        (1.0, 1.0),
        (0.5, 0.2),
        (0.05, 3.0),
        (3.0, 20.0),
        (20.0, 1.0),
        (300.0, 500.0),
    ]
    bounds_df = make_df(spark, shapes, "a DOUBLE, b DOUBLE").select(
        beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    bounds = np.array(bounds_df.collect()).ravel()
    sampled = np.array(
        [
            np.quantile(np.random.default_rng(0).beta(*shape, 100_000), 0.05)
            for shape in shapes
        ]
    )
    assert bounds[2:] == pytest.approx(sampled[2:], abs=0.005)
    assert (bounds[:2] <= sampled[:2]).all() and bounds[:2] == pytest.approx(
        sampled[:2], abs=0.03
    )
