"""Tests for URL rules and host reputation. All hosts and pages are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from swipelake.llm import queries
from swipelake.llm.url_filter import (
    beta_quantile,
    label_pages_by_content,
    compute_host_reputation,
    classify_urls,
)
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.builders import add_conflicting_columns, rows

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"
RATING_COLUMNS = ("alpha", "beta", "bad_rate", "bad_rate_low")


def make_labelled_pages(spark, counts_by_host):
    """Build labelled pages from a mapping of host to (bad page count, total page count)."""
    pages = (
        (f"http://{host}/", n < bad_count)
        for host, (bad_count, total) in counts_by_host.items()
        for n in range(total)
    )
    return rows(spark, OUTCOMES, pages)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?next=/x": ("example.net", "", None, "allow"),
        "x://example.com/de/\n://b": (
            "example.com",
            "/de/\n://b",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "://É.org/fr/"
        + "a" * 10**6: ("É.org", "/fr/" + "a" * 10**6, "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = add_conflicting_columns(rows(spark, PAGES, enumerate(cases)))
    classified_df = classify_urls(
        pages_df, rows(spark, OUTCOMES, []), queries.URL_RULES
    )
    assert values(
        classified_df, "host", "path", "rule", "verdict", by="page_id"
    ) == list(cases.values())


def test_host_reputation_shrinks_toward_domain_prior(spark, as_if_huge):
    counts_by_host = {f"h{n}.good{n % 8}.test": (2, 40) for n in range(24)}
    counts_by_host |= {f"h{n}.spam.test": (36, 40) for n in range(3)}
    counts_by_host |= {"unlucky.good1.test": (2, 2), "hacked.good2.test": (30, 40)}
    verdicts = {
        "h1.good1.test": "allow",
        "unlucky.good1.test": "allow",
        "hacked.good2.test": "block",
        "h1.spam.test": "block",
        "unseen.spam.test": "block",
        "unseen.example": "allow",
    }
    pages = [(n, f"https://{host}/") for n, host in enumerate(verdicts)]
    pages += [pages[0], (None, pages[3][1])]
    classified_df = classify_urls(
        rows(spark, PAGES, pages), make_labelled_pages(spark, counts_by_host)
    )
    expected = [*enumerate(verdicts.values()), (0, "allow"), (None, "block")]
    assert_same_rows(classified_df.select("page_id", "verdict").collect(), expected)


def test_estimates_prior_strength_from_data(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 8, 600)
    bad_counts = rng.binomial(20, true_rates)
    counts_by_host = {
        f"h{n:03d}.one.test": (int(count), 20) for n, count in enumerate(bad_counts)
    }
    ratings = values(
        compute_host_reputation(make_labelled_pages(spark, counts_by_host)),
        *RATING_COLUMNS,
        by="host",
    )
    alpha, beta, posterior_mean, lower_bound = np.array(ratings).T
    assert alpha + beta - 20 == pytest.approx(10, rel=0.25)
    assert np.mean((posterior_mean - true_rates) ** 2) < 0.8 * np.mean(
        (bad_counts / 20 - true_rates) ** 2
    )
    assert np.mean(true_rates > lower_bound) == pytest.approx(0.95, abs=0.03)


def test_extracts_registered_domain_and_suffix(spark):
    cases = {
        "10.0.0.1:80": ("10.0.0.1", ""),
        "a.b.shop.co.uk": ("shop.co.uk", "co.uk"),
        "localhost": ("localhost", "localhost"),
        "me@www.site.test.:8080": ("site.test", "test"),
    }
    reputation_df = compute_host_reputation(
        make_labelled_pages(spark, dict.fromkeys(cases, (1, 1)))
    )
    assert values(reputation_df, "domain", "suffix", by="host") == list(cases.values())


def test_beta_quantile_approximates_empirical_quantile(spark):
    shapes = [(0.01, 5.0), (1.0, 1.0), (2.0, 9.0), (30.0, 2.0), (500.0, 4000.0)]
    bound_col = beta_quantile(col("alpha"), col("beta"), 0.05)
    bounds_df = rows(spark, "alpha double, beta double", shapes).withColumn(
        "bound", bound_col
    )
    samples = (np.random.default_rng(0).beta(*shape, 400_000) for shape in shapes)
    expected = [np.quantile(sample, 0.05) for sample in samples]
    bounds = values(bounds_df, "bound", by="alpha")
    assert bounds[2:] == pytest.approx(expected[2:], abs=0.003)
    assert all(
        0 <= quantile - bound < 0.015 for bound, quantile in zip(bounds[:2], expected)
    )


def test_labels_pages_by_content(spark):
    bodies = [
        "<p>Fine, idiotic</p>",
        "<p>What an Idiot.</p>",
        "a$$$ b### c!! d*** e",
        "",
        None,
    ]
    pages_df = rows(spark, "url string, html string", zip("abcde", bodies))
    assert values(label_pages_by_content(pages_df), "bad", by="url") == [
        False,
        True,
        True,
        False,
        None,
    ]


def test_handles_empty_input(spark):
    assert classify_urls(rows(spark, PAGES, []), rows(spark, OUTCOMES, [])).count() == 0


def test_classifies_every_sample_page(spark, sample_dir):
    results = queries.url_reputation(spark, sample_dir).collect()
    assert len(results) == queries.table(spark, sample_dir, "pages").count()
    assert {row.verdict for row in results} == {"allow", "block"}
    assert all(0 <= row.bad_rate_low < row.bad_rate < 1 for row in results)
