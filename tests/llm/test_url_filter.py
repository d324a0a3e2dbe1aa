"""Test URL rules, URL parsing and host reputation against hand-computed and numerically integrated values."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.url_filter import beta_lower_bound, host_reputation, classify_urls
from tallyhouse.sources.tables import create_literal_df
from tests.helpers import collect_rows
from tests.llm.corpora import (
    as_dicts,
    same_rows,
    read_sample_rows,
    with_conflicting_columns,
)

OUTCOMES_SCHEMA = "url string, bad boolean"
LONG_PATH = "/" + "p" * 100_000
CASES = [
    (
        "http://A.Example.NET/en/1?x=/de/",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://net/#", "net", "/", "net/", "block"),
    ("http://planet/", "planet", "/", None, "allow"),
    (
        "https://m.example.com/de/x://y",
        "m.example.com",
        "/de/x://y",
        "example.com/de/",
        "block",
    ),
    ("://É.example.org/fr/\nx", "É.example.org", "/fr/\nx", "org/fr/", "allow"),
    (f"http://example.org{LONG_PATH}", "example.org", LONG_PATH, None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def _create_pages_df(spark, urls):
    return create_literal_df(spark, [(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    pages = with_conflicting_columns(
        _create_pages_df(spark, [case[0] for case in CASES]),
        "host",
        "path",
        "verdict",
        "bad",
        "bad_rate",
    )
    classified_df = classify_urls(
        pages,
        host_reputation(pages, create_literal_df(spark, [], OUTCOMES_SCHEMA)),
        queries.URL_RULES,
    )
    assert same_rows(
        collect_rows(classified_df.select("url", "host", "path", "rule", "verdict")),
        CASES,
    )
    assert set(collect_rows(classified_df.select("extra", "bad_rate"))) == {
        ("clash", 0.5)
    }


def test_reputation_follows_domain_prior_until_host_has_enough_labels(spark):
    def make_outcomes(host, num_bad, num_good):
        return [(f"http://{host}/", True)] * num_bad + [
            (f"http://{host}/", False)
        ] * num_good

    outcomes = [
        row for i in range(8) for row in make_outcomes(f"h{i}.spam.co.uk", 19, 1)
    ]
    outcomes += [
        row
        for i in range(40)
        for row in make_outcomes(f"h{i}.fine{i % 8}.co.uk", 1, 19)
    ]
    outcomes += make_outcomes("unlucky.fine0.co.uk", 1, 0) + make_outcomes(
        "hacked.fine1.co.uk", 60, 0
    )
    outcomes += [(None, None), ("http://new.spam.co.uk/", None)]
    expected_verdicts = {
        "h0.spam.co.uk": "block",
        "new.spam.co.uk": "block",
        "user@new.spam.co.uk.:8080": "block",
        "hacked.fine1.co.uk": "block",
        "unlucky.fine0.co.uk": "allow",
        "new.fine0.co.uk": "allow",
        "unknown.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    pages = _create_pages_df(spark, [f"http://{host}/" for host in expected_verdicts])
    reputation = host_reputation(
        pages, create_literal_df(spark, outcomes, OUTCOMES_SCHEMA), confidence=0.7
    )
    rows_by_host = {
        row["host"]: row for row in as_dicts(classify_urls(pages, reputation))
    }
    assert {
        host: row["verdict"] for host, row in rows_by_host.items()
    } == expected_verdicts
    assert (
        rows_by_host["new.fine0.co.uk"]["bad_rate"]
        < rows_by_host["unlucky.fine0.co.uk"]["bad_rate"]
        < 0.5
    )
    assert all(
        0 <= row["bad_rate_bound"] < row["bad_rate"] for row in rows_by_host.values()
    )


def test_beta_lower_bound_approximates_exact_quantile(spark):
    shape_params = [
        (1.0, 1.0),
        (2.0, 5.0),
        (5.0, 2.0),
        (30.0, 1.5),
        (3.0, 400.0),
        (900.0, 700.0),
    ]
    grid = np.linspace(0, 1, 200_001)[1:-1]
    params_df = create_literal_df(spark, shape_params, "a double, b double")
    for a, b, bound in collect_rows(
        params_df.withColumn("bound", beta_lower_bound(col("a"), col("b"), 0.95))
    ):
        log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
        cumulative_mass = np.exp(log_density - log_density.max()).cumsum()
        assert bound == pytest.approx(
            grid[np.searchsorted(cumulative_mass, 0.05 * cumulative_mass[-1])],
            abs=0.01 / min(a, b),
        )


def test_classifies_every_sample_page(spark, sample_dir):
    classified_rows = as_dicts(queries.url_reputation(spark, sample_dir))
    assert sorted(row["page_id"] for row in classified_rows) == sorted(
        row[0] for row in read_sample_rows(sample_dir, "pages")
    )
    assert all(
        0 < row["bad_rate"] < 1 and row["verdict"] in ("allow", "block")
        for row in classified_rows
    )


def test_classify_urls_handles_empty_input(spark):
    pages = _create_pages_df(spark, [])
    assert (
        classify_urls(
            pages, host_reputation(pages, create_literal_df(spark, [], OUTCOMES_SCHEMA))
        ).count()
        == 0
    )
