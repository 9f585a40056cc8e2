"""Filter web pages by explicit URL rules, falling back to host reputation.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate is shrunk towards that of
its registered domain, the domain's towards its public suffix, and the suffix's towards the global
rate. The prior strength at each level is estimated from the data. A host is blocked only if the
lower credible bound of its rate exceeds a threshold, so a few bad pages alone do not block it,
while a new host under a bad domain inherits that domain's reputation.

Pages are pre-aggregated by host before any shuffle, and skewed hosts are salted when joined back.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    try_divide,
    when,
)

from swipelake.llm.lexicons import LEXICONS
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.staging import Staged, stage

ALLOW, BLOCK = "allow", "block"

# The most common multi-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)

_LEVELS = ("suffix", "domain", "host")
_WEAKEST_PRIOR = 2.0
_DEFAULT_PRIOR = 20.0
_STRONGEST_PRIOR = 10_000.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains with the prefix ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.net/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``, lowercasing ASCII letters in the host.

    Both are empty for a null URL or one without ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return host.alias("host"), path.alias("path")


def label_pages_by_content(pages: DataFrame) -> DataFrame:
    """Derive a heuristic label for each ``url`` from its ``html``, for unlabelled crawls.

    A page is ``bad`` if it contains an abusive term or a sequence of words with trailing symbols.
    The label is null if the HTML is null.
    """
    abuse_pattern = "|".join(
        sorted({term for terms in LEXICONS.values() for term in terms})
    )
    spam_pattern = r"(?:[!#$%&*]{2,8} [^\s<]{1,40}?){4}"
    is_bad = col("html").rlike(rf"[\s>](?i:{abuse_pattern})\b") | col("html").rlike(
        spam_pattern
    )
    return pages.select("url", is_bad.alias("bad"))


def compute_host_reputation(
    labelled_pages: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate each host's bad-page rate from ``labelled_pages`` (``url``, nullable ``bad``).

    Returns ``host``, ``domain``, ``suffix``, the ``labelled`` and ``bad`` page counts, the
    posterior's ``alpha`` and ``beta``, its mean ``bad_rate``, and ``bad_rate_low``, the one-sided
    lower credible bound at the given ``confidence``. Hosts without labels get their domain's prior.
    """
    host, _ = parse_host_and_path(col("url"))
    host_counts = labelled_pages.groupBy(host).agg(
        F.count("bad").alias("labelled"),
        count_if(col("bad").cast("boolean")).alias("bad"),
    )
    sums = {name: coalesce(F.sum(name), lit(0)) for name in ("labelled", "bad")}
    hosts = stage(
        host_counts.withColumns(_parse_domain_and_suffix(compound_suffixes)), **sums
    )

    global_rate = (hosts.totals["bad"] + 0.5) / (
        hosts.totals["labelled"] + _DEFAULT_PRIOR
    )
    posteriors = None
    for depth, level in enumerate(_LEVELS):
        parent_keys = _LEVELS[:depth]
        groups = hosts.frame.groupBy(*parent_keys, level).agg(
            *(c.alias(n) for n, c in sums.items())
        )
        if posteriors is None:
            groups = groups.withColumn("prior", lit(global_rate))
        else:
            priors = stage(
                posteriors.select(*parent_keys, col("bad_rate").alias("prior"))
            )
            groups = lookup_join(groups, priors, parent_keys, row_id=level)
        posteriors = _shrink_to_prior(groups)
    return posteriors.withColumn(
        "bad_rate_low", beta_quantile(col("alpha"), col("beta"), 1 - confidence)
    )


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is
    blocked if its host's ``bad_rate_low``, estimated from ``labelled_pages``, exceeds
    ``max_bad_rate``. Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate``
    and ``bad_rate_low``.

    Null and malformed URLs are grouped under the empty host. Null and duplicate ids pass through,
    and labelled pages are not deduplicated. Without labels, only rules can block a page. Extra
    columns are ignored, and the result is empty if ``pages`` is empty.
    """
    labels = labelled_pages.select("url", col("bad").cast("boolean"))
    all_urls = labels.unionByName(pages.select("url"), allowMissingColumns=True)
    reputation = compute_host_reputation(all_urls, confidence, compound_suffixes)
    host_rates = stage(reputation.select("host", "bad_rate", "bad_rate_low"))

    parsed_urls = pages.select("page_id", *parse_host_and_path(col("url")))
    rule_matches = (
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return lookup_join(parsed_urls, host_rates, ["host"], row_id="page_id").select(
        "page_id",
        "host",
        "path",
        longest_match[0].alias("rule"),
        coalesce(longest_match[1], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_low",
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Estimate a lower quantile of the beta distribution with Paulson's cube-root approximation.

    The cube roots of the two underlying gamma variables are nearly normal, which gives a quadratic
    equation for their ratio. The error is under 0.003 for ``alpha >= 2``. For smaller ``alpha`` it
    underestimates, so the error never causes a block. Returns 0 if the equation has no root.
    """
    z = NormalDist().inv_cdf(probability)
    var_a = 1 / (9 * alpha)
    var_b = 1 / (9 * greatest(beta, lit(0.5)))
    mean_a, mean_b = 1 - var_a, 1 - var_b
    discriminant = var_a * mean_b**2 + var_b * mean_a**2 - z * z * var_a * var_b
    root = (mean_a**2 - z * z * var_a) / (mean_a * mean_b - z * sqrt(discriminant))
    odds = root**3 * var_b / var_a
    return when(mean_a + z * sqrt(var_a) > 0, odds / (1 + odds)).otherwise(0.0)


def _parse_domain_and_suffix(compound_suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract the registered domain and public suffix of ``host``, ignoring user info and port.

    An IP address is treated as its own domain.
    """
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?$", "")
    label_counts = sorted({suffix.count(".") + 1 for suffix in compound_suffixes})
    num_suffix_labels = reduce(
        lambda acc, n: when(
            substring_index(hostname, ".", -n).isin(*compound_suffixes), n
        ).otherwise(acc),
        label_counts,
        lit(1),
    )
    is_ip_address = hostname.rlike(r"^([\d.]*|\[.*)$")

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -count)

    return {
        "domain": when(is_ip_address, hostname).otherwise(
            get_last_labels(num_suffix_labels + 1)
        ),
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(num_suffix_labels)),
    }


def _shrink_to_prior(groups: DataFrame) -> DataFrame:
    """Compute each group's beta posterior from its ``prior`` rate and observed counts."""
    prior = col("prior")
    labelled_count = col("labelled")
    bad_count = col("bad")
    chi_squared = try_divide(
        (bad_count - labelled_count * prior) ** 2, labelled_count * prior * (1 - prior)
    )
    staged_groups = stage(
        groups,
        excess=F.sum(when(labelled_count > 1, chi_squared - 1)),
        room=F.sum(when(labelled_count > 1, labelled_count - 1)),
    )
    strength = _estimate_prior_strength(staged_groups)
    alpha = strength * prior + bad_count
    beta = strength * (1 - prior) + labelled_count - bad_count
    posterior = {
        "alpha": alpha,
        "beta": beta,
        "bad_rate": alpha / (strength + labelled_count),
    }
    return staged_groups.frame.withColumns(posterior).drop("prior")


def _estimate_prior_strength(groups: Staged) -> float:
    """Estimate the prior's effective sample size, in pages, by the method of moments.

    The variance of a beta-binomial count over n pages is ``1 + (n - 1) / (strength + 1)`` times
    the binomial variance.
    """
    overdispersion = groups.totals["excess"]
    max_overdispersion = groups.totals["room"]
    if not max_overdispersion:
        return _DEFAULT_PRIOR
    if overdispersion <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(max_overdispersion / overdispersion - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )
