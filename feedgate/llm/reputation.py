"""Empirical Bayes reputation scores for web hosts, estimated from pages labelled good or bad.

Hosts roll up to registered domains, and domains to suffixes. At each level, a node's bad-page rate
is beta-distributed around its parent's, with a dispersion estimated from all labels. Hosts with
few labels shrink toward their parent's rate, while hosts with many rely mostly on their own data.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_replace,
    sqrt,
    substring_index,
    when,
)

from feedgate.llm.joins import pin_and_coalesce
from feedgate.operators.joins import lookup_join
from feedgate.storage.scratch import CheckpointedFrame

# Common multi-label public suffixes. Pass a full public suffix list for wider coverage.
COMPOUND_SUFFIXES = (
    "ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn "
    "com.hk com.mx com.sg com.tr com.tw com.ua edu.au gov.au gov.uk ne.jp net.au or.jp org.au "
    "org.uk blogspot.com github.io"
).split()

# A level's spread is the intraclass correlation (ICC) between labels of the same node. It is
# clamped to these bounds and falls back to the default when it cannot be estimated.
_LEAST_SPREAD = 0.005
_DEFAULT_SPREAD = 0.1
_MOST_SPREAD = 0.5

_LEVELS = ("host", "domain", "suffix", "root")


@dataclass(frozen=True)
class _LevelStats:
    """Per-node `labelled` and `bad` page counts and the ICC for one hierarchy level."""

    members: CheckpointedFrame
    spread: float

    @property
    def weight(self) -> Column:
        """Per-label weight in the parent's estimate; decreases as the node's label count grows."""
        return 1 / (1 + greatest(col("labelled") - 1, lit(0)) * self.spread)


def compute_host_reputation(
    page_labels: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Score each host in `page_labels` (host, bad), where a null `bad` marks an unlabelled page.

    Returns one row per host: host, domain, suffix, labelled, bad, the posterior mean `bad_rate`,
    and `bad_rate_floor`, a lower bound on the true rate at the given confidence. If there are no
    labels at all, every host gets a rate of 0.5 and a lower bound near 0.
    """
    counts = page_labels.groupBy("host").agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    nodes = pin_and_coalesce(_add_domain_hierarchy(counts, compound_suffixes))
    levels = []
    for depth in range(1, len(_LEVELS)):
        ancestor_cols = _LEVELS[depth:]
        level = _LevelStats(nodes, _spread(nodes.frame, ancestor_cols[0]))
        levels.append(level)
        weighted_counts = [
            F.sum(level.weight * col(name)).alias(name) for name in ("labelled", "bad")
        ]
        nodes = pin_and_coalesce(
            nodes.frame.groupBy(*ancestor_cols).agg(*weighted_counts)
        )

    posteriors = _add_posterior(nodes.frame, mean=lit(0.5), strength=lit(2.0))
    for level, parent_col in reversed(list(zip(levels, _LEVELS[1:], strict=True))):
        posteriors = _shrink_toward_parent(
            level,
            pin_and_coalesce(posteriors.select(parent_col, "alpha", "beta")),
            parent_col,
        )
    alpha, beta = col("alpha"), col("beta")
    return posteriors.select(
        "host",
        "domain",
        "suffix",
        "labelled",
        "bad",
        (alpha / (alpha + beta)).alias("bad_rate"),
        _beta_lower_bound(alpha, beta, confidence).alias("bad_rate_floor"),
    )


def _add_domain_hierarchy(
    hosts: DataFrame, compound_suffixes: Collection[str]
) -> DataFrame:
    """Add domain, suffix and root columns. An IP address is its own domain with an empty suffix."""
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    n_suffix_labels = lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        is_compound = substring_index(hostname, ".", -n_labels).isin(
            list(compound_suffixes)
        )
        n_suffix_labels = when(is_compound, n_labels).otherwise(n_suffix_labels)

    def get_trailing_labels(n_labels: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -n_labels)

    is_ip = hostname.rlike(r"\A(\[.*|[0-9.]+)\z")
    return hosts.withColumns(
        {
            "domain": when(is_ip, hostname).otherwise(
                get_trailing_labels(n_suffix_labels + 1)
            ),
            "suffix": when(is_ip, "").otherwise(get_trailing_labels(n_suffix_labels)),
            "root": lit(""),
        }
    )


def _spread(nodes: DataFrame, parent_col: str) -> float:
    """Estimate the ICC by the ANOVA method of moments, comparing nodes within each parent."""
    labelled = col("labelled").cast("double")
    bad = col("bad").cast("double")
    sum_squares = F.sum(bad * bad / labelled)
    parent_stats = (
        nodes.where(labelled > 0)
        .groupBy(parent_col)
        .agg(
            (sum_squares - F.sum(bad) ** 2 / F.sum(labelled)).alias("between"),
            (count("*") - 1).alias("between_freedom"),
            (F.sum(bad) - sum_squares).alias("within"),
            (F.sum(labelled) - count("*")).alias("within_freedom"),
            (F.sum(labelled) - F.sum(labelled**2) / F.sum(labelled)).alias("size"),
        )
        .where(col("between_freedom") > 0)
        .drop(parent_col)
    )
    sums = parent_stats.agg(
        *[F.sum(name).alias(name) for name in parent_stats.columns]
    ).first()
    if not sums.between_freedom or sums.within_freedom < 1:
        return _DEFAULT_SPREAD
    ms_between = sums.between / sums.between_freedom
    ms_within = sums.within / sums.within_freedom
    denominator = ms_between + (sums.size / sums.between_freedom - 1) * ms_within
    if denominator < 1e-9:
        return _DEFAULT_SPREAD
    return min(max((ms_between - ms_within) / denominator, _LEAST_SPREAD), _MOST_SPREAD)


def _shrink_toward_parent(
    level: _LevelStats, parents: CheckpointedFrame, parent_col: str
) -> DataFrame:
    """Compute each node's posterior, using its parent's leave-one-out posterior as the prior.

    The prior variance combines the level's dispersion with the uncertainty in the parent's rate.
    """
    parent_strength = col("alpha") + col("beta") - level.weight * col("labelled")
    prior_mean = (col("alpha") - level.weight * col("bad")) / parent_strength
    prior_strength = 1 / (level.spread + (1 - level.spread) / (parent_strength + 1)) - 1
    return _add_posterior(
        lookup_join(level.members.frame, parents, [parent_col]),
        prior_mean,
        prior_strength,
    )


def _add_posterior(nodes: DataFrame, mean: Column, strength: Column) -> DataFrame:
    good_count = col("labelled") - col("bad")
    return nodes.withColumns(
        {
            "alpha": mean * strength + col("bad"),
            "beta": (1 - mean) * strength + good_count,
        }
    )


def _beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a beta distribution's lower quantile with a moment-matched Wilson interval."""
    z = NormalDist().inv_cdf(confidence)
    mean, n = alpha / (alpha + beta), alpha + beta + 1
    margin = z * sqrt(mean * (1 - mean) / n + z**2 / (4 * n**2))
    return greatest((mean + z**2 / (2 * n) - margin) / (1 + z**2 / n), lit(0.0))
