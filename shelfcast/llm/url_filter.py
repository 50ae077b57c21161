"""URL filtering based on explicit rules and empirical Bayes host reputation.

Labelled pages provide counts of good and bad outcomes per host. Each host's bad-page rate has a beta prior
centred on its registered domain's rate, each domain's on its public suffix's, and each suffix's on the global rate.
The prior strength at each level is estimated from the variance between siblings. A host is blocked when the lower
credible bound of its rate exceeds the threshold, so a few bad pages block a host only if its siblings are also bad.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import let
from shelfcast.llm.joins import attach
from shelfcast.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Top-level domains are implicitly treated as suffixes.
PUBLIC_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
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
    "com.tw",
    "edu.au",
    "github.io",
    "gov.au",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "org.au",
    "org.uk",
    "wordpress.com",
)

# Prior strength in pages: the minimum, the maximum, and the default for a level with no siblings to compare.
_WEAKEST_PRIOR = 2.0
_STRONGEST_PRIOR = 200.0
_DEFAULT_PRIOR = 10.0
# Cap on a node's weight, in pages, when estimating the variance between siblings.
_FULL_SAY = 20.0

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``. Empty if absent."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1), _UPPER, _LOWER
    )


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment. Empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Mark each page as allowed or blocked using the longest matching rule, falling back to host reputation.

    Ties between rules are broken by list order. A null or malformed URL gets an empty host and path and is
    scored like any other host. A host with no outcomes inherits the reputation of its domain or suffix. If there
    are no outcomes at all, only rules can block a page. Duplicate pages are preserved; other columns are ignored.

    Args:
        outcomes: One row per labelled page, with ``url`` and the boolean ``bad``. Null labels are ignored.
        max_bad_rate: A host is blocked if its bad-page rate exceeds this with probability ``confidence``.

    Returns:
        A DataFrame with ``id_column``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, and the
        host's ``bad_rate`` (posterior mean) and ``bad_rate_lower`` (lower credible bound).
    """
    url = F.col(url_column)
    parsed_df = materialize(
        pages.select(
            F.col(id_column).alias("id"),
            url_host(url).alias("host"),
            url_path(url).alias("path"),
        )
    )
    reputation_df = host_reputation(parsed_df, outcomes, confidence, public_suffixes)
    scored_df = attach(
        parsed_df, materialize(reputation_df), "host", "n_pages", ["id", "path"]
    )
    reputation_verdict = F.when(
        F.col("bad_rate_lower") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return scored_df.withColumn("fitting", _match_longest_rule(rules)).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("fitting.name").alias("rule"),
        F.coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_lower",
    )


def host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior bad-page rate for each ``host`` in ``pages`` or in the labelled ``outcomes``.

    Counts are aggregated up the hierarchy, then propagated back down. A child's contribution is capped at its
    level's prior strength, so one large host cannot dominate its domain. A child's prior excludes its own pages.

    Returns:
        A DataFrame with ``host``, ``domain``, ``suffix``, ``n_pages``, ``n_labelled``, ``n_bad``, the posterior
        parameters ``alpha`` and ``beta``, ``bad_rate`` and ``bad_rate_lower``.
    """
    labelled_df = outcomes.where(F.isnotnull("bad")).select(
        url_host(F.col("url")).alias("host"),
        F.lit(1).alias("n"),
        F.col("bad").cast("int").alias("k"),
    )
    combined_df = pages.select("host", F.lit(1).alias("size")).unionByName(
        labelled_df, allowMissingColumns=True
    )
    counts_df = combined_df.groupBy("host").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("size", "n", "k")]
    )
    hosts = _HierarchyLevel.of(
        counts_df.withColumns(_domain_and_suffix(public_suffixes)), "domain"
    )
    domains = _HierarchyLevel.of(hosts.passed_up("domain", "suffix"), "suffix")
    suffixes = _HierarchyLevel.of(domains.passed_up("suffix"))

    n, k = suffixes.passed_up().select("n", "k").first()
    # The global rate has a uniform prior, equivalent to one good page and one bad page.
    smoothed_df = suffixes.inherit(
        suffixes.nodes, F.lit((n or 0) + 2.0), F.lit((k or 0) + 1.0)
    )
    for level, parent_key in ((domains, "suffix"), (hosts, "domain")):
        parents_df = smoothed_df.selectExpr(
            parent_key, "size AS n_children", "all_n AS parent_n", "all_k AS parent_k"
        )
        nodes = attach(
            level.nodes,
            materialize(parents_df),
            parent_key,
            "n_children",
            level.nodes.columns,
        )
        smoothed_df = level.inherit(nodes, F.col("parent_n"), F.col("parent_k"))
    posterior_df = smoothed_df.selectExpr(
        "host",
        "domain",
        "suffix",
        "size AS n_pages",
        "n AS n_labelled",
        "k AS n_bad",
        "all_k AS alpha",
        "all_n - all_k AS beta",
        "all_k / all_n AS bad_rate",
    )
    return posterior_df.withColumn(
        "bad_rate_lower", beta_lower_bound(F.col("alpha"), F.col("beta"), confidence)
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the value that a beta variable exceeds with probability ``confidence`` (Paulson 1942).

    The cube roots of the two underlying gamma variables are treated as normally distributed. If a shape
    parameter is too small for this approximation, the result is biased towards 0.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(0.5))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    spread = F.sqrt(mean_a**2 * var_b + mean_b**2 * var_a - z**2 * var_a * var_b)
    odds = (
        alpha
        / beta
        * ((mean_a**2 - z**2 * var_a) / (mean_a * mean_b + z * spread)) ** 3
    )
    return F.when(mean_a > z * F.sqrt(var_a), odds / (1 + odds)).otherwise(0.0)


@dataclass(frozen=True)
class _HierarchyLevel:
    """One hierarchy level (host, domain or suffix) and its prior strength. Each node has ``k`` bad outcomes out of ``n``."""

    nodes: DataFrame
    strength: float

    @classmethod
    def of(cls, nodes: DataFrame, *parent_keys: str) -> _HierarchyLevel:
        nodes = materialize(nodes)
        return cls(nodes, _prior_strength(nodes, parent_keys))

    def passed_up(self, *parent_keys: str) -> DataFrame:
        """Aggregate the nodes' discounted outcome counts to the parent level."""
        discount = self._carried(F.col("n"))
        return self.nodes.groupBy(*parent_keys).agg(
            F.count("*").alias("size"),
            F.sum(discount * F.col("n")).alias("n"),
            F.sum(discount * F.col("k")).alias("k"),
        )

    def inherit(
        self, nodes: DataFrame, parent_n: Column, parent_k: Column
    ) -> DataFrame:
        """Add ``all_n`` and ``all_k``: each node's own counts plus its parent's discounted leave-one-out counts."""
        n, k = F.col("n"), F.col("k")
        other_n = parent_n - self._carried(n) * n
        other_k = parent_k - self._carried(n) * k
        discount = self._carried(other_n)
        return nodes.withColumns(
            {"all_n": n + discount * other_n, "all_k": k + discount * other_k}
        )

    def _carried(self, n: Column) -> Column:
        """Return the discount factor for ``n`` observations propagated between a node and its parent."""
        return self.strength / (self.strength + n)


def _prior_strength(nodes: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta-binomial alpha + beta as within-node variance over between-sibling variance (Kleinman 1973)."""
    rate = F.col("k") / F.col("n")
    weight = F.least("n", F.lit(_FULL_SAY))
    total_weight = F.sum(weight)
    sibling_stats_df = (
        nodes.where(F.col("n") > 0)
        .groupBy(*parent_keys)
        .agg(
            (
                F.sum(weight * rate**2) - F.sum(weight * rate) ** 2 / total_weight
            ).alias("scatter"),
            (total_weight - F.sum(weight**2) / total_weight).alias("per_variance"),
            (
                F.sum(weight / F.col("n"))
                - F.sum(weight**2 / F.col("n")) / total_weight
            ).alias("per_noise"),
            F.sum(weight * rate * (1 - rate)).alias("within"),
            F.sum(weight - weight / F.col("n")).alias("per_within"),
        )
    )
    totals_df = sibling_stats_df.agg(
        *map(F.sum, sibling_stats_df.drop(*parent_keys).columns)
    )
    ss_between, between_coef, noise_coef, ss_within, within_coef = totals_df.first()
    if ss_between is None or min(between_coef, within_coef) < 1e-6:
        return _DEFAULT_PRIOR
    within_variance = ss_within / within_coef
    between_variance = (ss_between - noise_coef * within_variance) / between_coef
    if between_variance <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(within_variance / between_variance, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _domain_and_suffix(public_suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive a host's registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^(\d+\.){3}\d+$|^\[")
    n_suffix_labels = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        has_public_suffix = F.substring_index(hostname, ".", -n_labels).isin(
            *public_suffixes
        )
        n_suffix_labels = F.when(has_public_suffix, n_labels).otherwise(n_suffix_labels)

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    return {
        "domain": F.when(is_ip_address, hostname).otherwise(
            get_last_labels(n_suffix_labels + 1)
        ),
        "suffix": F.when(is_ip_address, "").otherwise(get_last_labels(n_suffix_labels)),
    }


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = F.array(
        *[
            F.struct(
                F.lit(f".{rule.host.lower()}"),
                F.lit(rule.path),
                F.lit(rule.name),
                F.lit(rule.verdict),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ]
    ).cast("array<struct<host: string, path: string, name: string, verdict: string>>")

    def find_first_match(dotted_host: Column) -> Column:
        matches = F.filter(
            sorted_rules,
            lambda rule: dotted_host.endswith(rule["host"])
            & F.col("path").startswith(rule["path"]),
        )
        return F.get(matches, 0)

    return let(F.concat(F.lit("."), "host"), find_first_match)
