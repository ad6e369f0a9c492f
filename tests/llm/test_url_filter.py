"""Tests for URL rules, hierarchical shrinkage across domains, and the posterior bound."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.rows import row_multiset, create_df, collect_dicts
from vaultloom.llm import corpus, url_filter

PAGES_SCHEMA = "page_id bigint, url string, bad boolean"
SPAM_FARM_HOSTS = {f"h{n}.farm.co.uk" for n in range(5)}


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "x://WWW.Example.com/en/?b#c": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "a://net/fr/\nb://c/": ("net", "/fr/\nb://c/", "net/fr/", "block"),
        "http://Ü.net:80/es/": ("Ü.net:80", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, None) for page_id, url in enumerate(expected)],
    )
    classified_df = url_filter.classify_urls(pages_df, corpus.URL_RULES)
    actual = sorted(
        row_multiset(classified_df, "page_id", "host", "path", "rule", "verdict")
    )
    assert [row[1:] for row in actual] == list(expected.values())


def get_blocked_hosts(spark, host_labels, rules=()):
    """Return the blocked hosts among eight benign domains, one spam farm and `host_labels`."""
    base_labels = {f"h{n}.site{n % 8}.co.uk": [True] + [False] * 29 for n in range(40)}
    base_labels |= {f"h{n}.farm.co.uk": [True] * 29 + [False] for n in range(5)}
    rows = [
        (1, f"http://{host}/", bad)
        for host, labels in (base_labels | host_labels).items()
        for bad in labels
    ]
    classified_df = url_filter.classify_urls(
        create_df(spark, PAGES_SCHEMA, rows), rules
    )
    return set(row_multiset(classified_df.where("verdict = 'block'"), "host"))


def test_host_with_few_labels_falls_back_to_domain_prior(cramped):
    host_labels = {"unlucky.site1.co.uk": [True] * 3, "lucky.farm.co.uk": [False]}
    host_labels |= dict.fromkeys(
        ["new.farm.co.uk:8080", "new.site3.co.uk", "10.0.0.1"], [None]
    )
    assert get_blocked_hosts(cramped, host_labels) == SPAM_FARM_HOSTS | {
        "lucky.farm.co.uk",
        "new.farm.co.uk:8080",
    }


def test_many_labels_override_domain_prior_and_rule_overrides_both(spark):
    host_labels = {"hacked.site2.co.uk": [True] * 60, "honest.farm.co.uk": [False] * 30}
    blocked_hosts = get_blocked_hosts(
        spark, host_labels, [url_filter.UrlRule("allow", "h0.farm.co.uk")]
    )
    assert blocked_hosts == SPAM_FARM_HOSTS - {"h0.farm.co.uk"} | {"hacked.site2.co.uk"}


def test_beta_quantile_approximates_simulated_quantile(spark):
    shape_params = list(
        product([0.01, 0.7, 2.0, 15.0, 4000.0], [0.5, 2.0, 15.0, 4000.0])
    )
    bound = url_filter.beta_quantile(col("a"), col("b"), 0.05).alias("bound")
    rng = np.random.default_rng(0)
    for row in collect_dicts(
        create_df(spark, "a double, b double", shape_params).select("*", bound)
    ):
        simulated = np.quantile(rng.beta(row["a"], row["b"], 100_000), 0.05)
        assert row["bound"] == pytest.approx(simulated, abs=0.02)


def test_pages_join_labels_on_doc_id_in_url_path(spark):
    urls = [
        "http://a/en/1.html?p=2",
        "http://a/fr/2/",
        "http://a/de/3#top",
        "http://1/",
        None,
    ]
    label_rows = [(1, 1, 0), (2, 0, 0), (3, None, 1)]
    labels_df = create_df(spark, "doc_id bigint, quality int, toxic int", label_rows)
    pages_df = create_df(spark, "page_id bigint, url string", enumerate(urls))
    page_labels = sorted(
        row_multiset(corpus.label_pages(pages_df, labels_df), "page_id", "bad")
    )
    assert [bad for _, bad in page_labels] == [False, True, True, None, None]
