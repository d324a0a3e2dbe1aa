"""Filter pages by explicit allow and block rules, falling back to host reputation.

Each host's bad-page rate has a beta prior centred on the other hosts in its registered domain. The domain's
prior is centred on the other domains under its suffix, and the suffix's on the rest of the web. This avoids
double-counting labelled pages, and shrinks hosts with few labels towards their siblings. The prior strength
at each level is estimated from the variance between its members.
"""

from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    try_divide,
    when,
)

from tallyhouse.llm.corpus import ascii_lower, stored
from tallyhouse.operators.joins import join_per_key

ALLOW, BLOCK = "allow", "block"
# Common two-label public suffixes. Pass the full public suffix list for wider coverage.
COMMON_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)
_LEVELS = ("web", "suffix", "domain", "host")
# Minimum and maximum prior strength, as an equivalent number of labelled pages.
_WEAKEST, _STRONGEST = 2.0, 1000.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _url_part(group: int) -> Column:
    return regexp_extract(
        coalesce(col("url").cast("string"), lit("")), "://([^/?#]*)([^?#]*)", group
    )


def _with_host_hierarchy(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add the hierarchy levels above ``host``. An IP address is its own domain, with an empty suffix."""
    hostname = regexp_replace("host", r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")
    depth = lit(1)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        depth = when(
            substring_index("name", ".", -num_labels).isin(*suffixes), num_labels
        ).otherwise(depth)
    is_dns_name = ~col("name").rlike(r"\A(\[|[0-9.]+\z)")
    levels = {
        "domain": when(
            is_dns_name, expr("substring_index(name, '.', -depth - 1)")
        ).otherwise(col("name")),
        "suffix": when(
            is_dns_name, expr("substring_index(name, '.', -depth)")
        ).otherwise(""),
        "web": lit(""),
    }
    return (
        hosts.withColumn("name", hostname)
        .withColumn("depth", depth)
        .withColumns(levels)
        .drop("name", "depth")
    )


def _estimate_prior_strength(level_stats: DataFrame) -> float:
    """Estimate by the method of moments: counts have 1 + (n - 1) / (strength + 1) times the binomial variance."""
    n = col("n_labelled")
    expected = col("n_labelled") * col("prior_mean")
    overdispersion = (
        try_divide((col("n_bad") - expected) ** 2, expected * (1 - col("prior_mean")))
        - 1
    )
    correlation = (
        level_stats.filter(n > 1).agg(F.sum(overdispersion) / F.sum(n - 1)).first()[0]
    )
    if correlation is None:
        return _WEAKEST
    return max(1 / max(correlation, 1 / (_STRONGEST + 1)) - 1, _WEAKEST)


def beta_lower_bound(a: Column, b: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of Beta(a, b) at ``confidence``, using Paulson's cube-root approximation.

    At 95%, the error is 0.01 for shape parameters of 1 and shrinks as they grow. Below 1 the bound is biased towards 0.
    """
    z = NormalDist().inv_cdf(confidence)
    b = greatest(b, lit(1.0))
    p = 1 / (9 * greatest(a, lit(1.0)))
    q = 1 / (9 * b)
    spread = sqrt(
        greatest(p * (1 - q) ** 2 + q * (1 - p) ** 2 - z * z * p * q, lit(0.0))
    )
    root = greatest(
        ((1 - p) ** 2 - z * z * p) / ((1 - p) * (1 - q) + z * spread), lit(0.0)
    )
    return when(a >= 1, 1 - b / (a * root**3 + b)).otherwise(0.0)


def host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Return the posterior mean ``bad_rate`` and its lower bound ``bad_rate_bound`` for each ``host`` in either table.

    ``outcomes`` has a ``url`` and a boolean ``bad`` for each labelled page. Every row is counted, except
    those where ``bad`` is null.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and below 1")
    all_urls = pages.select("url").unionByName(
        outcomes.select("url", "bad"), allowMissingColumns=True
    )
    host_counts = all_urls.groupBy(ascii_lower(_url_part(1)).alias("host")).agg(
        count("bad").alias("n_labelled"), count_if("bad").alias("n_bad")
    )
    hosts = stored(_with_host_hierarchy(host_counts, suffixes), "host-outcomes")
    totals = [F.sum(name).alias(name) for name in ("n_labelled", "n_bad")]

    # Represent each posterior as pseudo-counts of bad pages and total pages. The root prior is uniform.
    posterior = (
        hosts.groupBy("web")
        .agg(*totals)
        .selectExpr("web", "n_bad + 1D AS bad", "n_labelled + 2D AS pages")
    )
    for depth in range(1, len(_LEVELS)):
        level_keys = _LEVELS[: depth + 1]
        parent_keys = _LEVELS[:depth]
        level_stats = join_per_key(
            hosts.groupBy(*level_keys).agg(*totals), posterior, parent_keys
        )
        leave_one_out_mean = (col("bad") - col("n_bad")) / (
            col("pages") - col("n_labelled")
        )
        level_stats = stored(
            level_stats.withColumn("prior_mean", leave_one_out_mean),
            f"{level_keys[-1]}-priors",
        )
        strength = _estimate_prior_strength(level_stats)
        posterior = level_stats.select(
            *level_keys,
            (strength * col("prior_mean") + col("n_bad")).alias("bad"),
            (strength + col("n_labelled")).alias("pages"),
        )
    bound = beta_lower_bound(col("bad"), col("pages") - col("bad"), confidence)
    return posterior.select(
        "host",
        (col("bad") / col("pages")).alias("bad_rate"),
        bound.alias("bad_rate_bound"),
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the host's reputation, the matching ``rule`` and a ``verdict``.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches, a page is
    blocked when the lower bound of its host's bad rate exceeds ``max_bad_rate``. Hosts missing from
    ``reputation`` are allowed.

    URLs that are null, empty or missing ``://`` get an empty host and path, and share one reputation.
    URLs may be of any length. Duplicate rows are preserved, and empty input gives empty output. Other columns
    pass through unless their name collides with an added column.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    matches = [
        concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(rule.path)
        for rule in sorted_rules
    ]
    rule_names = [
        when(is_match, rule.host + rule.path)
        for is_match, rule in zip(matches, sorted_rules)
    ]
    verdicts = [
        when(is_match, rule.verdict) for is_match, rule in zip(matches, sorted_rules)
    ]
    fallback_verdict = when(col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    parsed = pages.drop(*reputation.columns, "path", "rule", "verdict").withColumns(
        {"host": ascii_lower(_url_part(1)), "path": _url_part(2)}
    )
    return parsed.join(reputation, "host", "left").withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(*verdicts, fallback_verdict),
        }
    )
