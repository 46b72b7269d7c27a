"""URL filtering with explicit allow/block rules, falling back to host reputation."""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from feedgate.functions.names import column
from feedgate.llm.joins import pin_and_coalesce
from feedgate.llm.reputation import COMPOUND_SUFFIXES, compute_host_reputation
from feedgate.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = concat(lit("."), host).endswith(f".{self.host.lower()}")
        return host_matches & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment; empty if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def evaluate_urls(
    pages: DataFrame,
    labelled_urls: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
    url_col: str = "url",
) -> DataFrame:
    """Add host, path, bad_rate, bad_rate_floor, rule and verdict to every page.

    Host reputation is estimated from `labelled_urls` (url, bad). The longest matching rule applies,
    and block rules take precedence on ties. If no rule matches, a page is blocked when its host's
    bad-page rate exceeds `max_bad_rate` at the given confidence.

    Null or malformed URLs get an empty host, which is scored like any other. Null labels are
    ignored, and duplicate labels each count. Duplicate pages are preserved. With no labels, only
    rules block pages. Labels are pre-aggregated before the shuffle, and pages of skewed hosts are
    split across tasks.
    """
    host = url_host(column(url_col))
    labelled = labelled_urls.select(host.alias("host"), col("bad").cast("boolean"))
    page_labels = labelled.unionByName(
        pages.select(host.alias("host")), allowMissingColumns=True
    )
    rate_cols = ["bad_rate", "bad_rate_floor"]
    host_rates = pin_and_coalesce(
        compute_host_reputation(page_labels, confidence, compound_suffixes).select(
            "host", *rate_cols
        )
    )

    parsed_pages = pages.withColumns(
        {"host": host, "path": url_path(column(url_col))}
    ).drop(*rate_cols)
    ordered_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    )
    rule_matches = [
        (rule, rule.fits(col("host"), col("path"))) for rule in ordered_rules
    ]
    reputation_verdict = when(col("bad_rate_floor") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    rule_names = [when(is_match, rule.name) for rule, is_match in rule_matches]
    rule_verdicts = [when(is_match, rule.verdict) for rule, is_match in rule_matches]
    return lookup_join(parsed_pages, host_rates, ["host"], "left").withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(*rule_verdicts, reputation_verdict),
        }
    )
