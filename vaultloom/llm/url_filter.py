"""URL filtering using explicit rules and empirical-Bayes host reputation.

A host's bad-page rate has a beta prior centred on its registered domain's rate. The domain's prior
is centred on its public suffix, and the suffix's on the whole corpus. Each level's prior strength
is estimated from the overdispersion of its members relative to binomial variance (Kleinman,
"Proportions with extraneous variance", 1973). A host is blocked only when the lower bound of its
posterior is high, so a host with few or no labels inherits the reputation of its domain and suffix.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from vaultloom.operators.keys import allow_skew_join
from vaultloom.session import materialize

# Second-level labels under which many countries register domains, as in co.uk or com.au.
COUNTRY_SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "gov", "net", "org")

# Bounds on the prior strength, expressed as an equivalent number of labelled pages.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 200.0


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains with the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationPolicy:
    """Block a host whose bad-page rate exceeds `max_bad_share` at the given `confidence` level.

    `suffixes` lists multi-label public suffixes not covered by `COUNTRY_SECOND_LEVEL_DOMAINS`.
    """

    max_bad_share: float = 0.5
    confidence: float = 0.95
    suffixes: tuple[str, ...] = ()


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`, or empty."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and `?` or `#`; empty if `url` is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Allow or block each row of `pages` (`page_id`, `url`, `bad`), where `bad` may be null.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and the host's `bad_share` and
    `lower_bound` for every row, including duplicates and rows with a null id. The longest matching
    rule applies, and block rules win ties. If no rule matches, host reputation sets the verdict.
    Null and malformed URLs are grouped under the empty host.
    """
    url_parts = url_host("url").alias("host"), url_path("url").alias("path")
    urls = materialize(pages.select("page_id", *url_parts, "bad"))
    reputations = host_reputations(urls, policy).select(
        "host", "bad_share", "lower_bound"
    )
    reputation_verdict = when(
        col("lower_bound") > policy.max_bad_share, "block"
    ).otherwise("allow")
    enriched_urls = urls.join(allow_skew_join(reputations), "host").withColumn(
        "rule", _longest_matching_rule(rules)
    )
    return enriched_urls.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", reputation_verdict).alias("verdict"),
        "bad_share",
        "lower_bound",
    )


def host_reputations(
    pages: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Estimate each host's posterior bad-page rate from the labels in `pages` (`host`, `bad`).

    Returns `host`, `domain`, `suffix`, the counts `labelled` and `bad`, the posterior mean
    `bad_share` and its `lower_bound`. If there are no labels, no host has a high lower bound.
    """
    counts = pages.groupBy("host").agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    hosts = materialize(
        counts.withColumns(_domain_hierarchy(col("host"), policy.suffixes))
    )
    n_labelled, n_bad = hosts.agg(F.sum("labelled"), F.sum("bad")).first()
    global_prior = ((n_bad or 0) + 0.5) / ((n_labelled or 0) + 1)

    def sum_counts_by(*levels: str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("labelled", "bad"))
        return hosts.groupBy(*levels).agg(*sums)

    def join_priors(
        parents: DataFrame, join_key: str, children: DataFrame
    ) -> DataFrame:
        priors = parents.select(join_key, col("bad_share").alias("prior"))
        return children.join(allow_skew_join(priors), join_key)

    suffixes = _apply_shrinkage(
        sum_counts_by("suffix").withColumn("prior", lit(global_prior))
    )
    domains = _apply_shrinkage(
        join_priors(suffixes, "suffix", sum_counts_by("suffix", "domain"))
    )
    posterior = _apply_shrinkage(join_priors(domains, "domain", hosts))
    lower_bound = beta_quantile(col("alpha"), col("beta"), 1 - policy.confidence)
    return posterior.select(
        "host",
        "domain",
        "suffix",
        "labelled",
        "bad",
        "bad_share",
        lower_bound.alias("lower_bound"),
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate a quantile in the lower half of a beta distribution, to within about 0.02.

    The odds are a ratio of two gamma variables, whose cube roots are nearly normal (Paulson, "An
    approximate normalization of the analysis of variance distribution", 1942). The approximation
    fails for very small `beta`, so it is clamped to at least 0.5. This can only lower the result.
    """
    z = NormalDist().inv_cdf(1 - probability)
    beta = greatest(beta, lit(0.5))
    numerator_var = 1 / (9 * alpha)
    denominator_var = 1 / (9 * beta)
    numerator_mean = 1 - numerator_var
    denominator_mean = 1 - denominator_var
    constant_term = numerator_mean * numerator_mean - z * z * numerator_var
    sqrt_term = sqrt(
        denominator_var * constant_term
        + denominator_mean * denominator_mean * numerator_var
    )
    root = constant_term / (numerator_mean * denominator_mean + z * sqrt_term)
    odds = alpha / beta * F.pow(root, 3)
    return when(
        (numerator_mean > 0) & (constant_term > 0), odds / (1 + odds)
    ).otherwise(0.0)


def _domain_hierarchy(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive the registered domain and public suffix columns from a host.

    An IP address or single-label hostname is its own domain and has an empty suffix.
    """
    hostname = regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    country_pattern = rf"(?:{'|'.join(COUNTRY_SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}"
    suffix_pattern = "|".join(
        [*map(re.escape, suffixes), country_pattern, r"[^.\d][^.]*"]
    )
    pattern = rf"(?:^|\.)([^.]+\.({suffix_pattern}))$"
    domain = nullif(regexp_extract(hostname, pattern, 1), lit(""))
    return {
        "domain": coalesce(domain, hostname),
        "suffix": regexp_extract(hostname, pattern, 2),
    }


def _apply_shrinkage(counts: DataFrame) -> DataFrame:
    """Update each row's `prior` mean with its counts, using a strength fitted to this level.

    Under a prior of strength s, the squared standardised residual of n labels has expected value
    1 + (n - 1) / (s + 1). Summing over the rows and solving for s gives the estimate.
    """
    counts = materialize(counts)
    n = col("labelled")
    bad = col("bad")
    prior = col("prior")
    squared_residual = try_divide(F.pow(bad - n * prior, 2), n * prior * (1 - prior))
    overdispersion, dof = (
        counts.where(n > 1).agg(F.sum(squared_residual - 1), F.sum(n - 1)).first()
    )
    fitted_strength = (
        dof / overdispersion - 1
        if overdispersion and overdispersion > 0
        else MAX_STRENGTH
    )
    strength = min(max(fitted_strength, MIN_STRENGTH), MAX_STRENGTH)
    alpha = bad + strength * prior
    beta = n - bad + strength * (1 - prior)
    return counts.withColumns(
        {"alpha": alpha, "beta": beta, "bad_share": alpha / (n + strength)}
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        matches_host = concat(lit("."), "host").endswith(f".{rule.host}")
        fields = lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(matches_host & col("path").startswith(rule.path), struct(*fields))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), no_match)
