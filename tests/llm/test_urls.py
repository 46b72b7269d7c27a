"""Tests for URL rules and host reputation. All hosts are synthetic."""

from __future__ import annotations

import numpy as np

from feedgate.llm.queries import URL_RULES
from feedgate.llm.urls import ALLOW, BLOCK, UrlRule, evaluate_urls
from feedgate.operators.frames import local_frame
from tests.llm.support import uses_python_udf
from tests.support import session_settings

OUTCOME_SCHEMA = "url string, bad boolean"


def test_applies_longest_matching_rule_and_defaults_to_allow_without_labels(spark):
    expected = [
        (
            "https://WWW.Example.ORG/es/1?a#b",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("x://Ä.com/DE/://b.com/de/", "Ä.com", "/DE/://b.com/de/", None, ALLOW),
        ("http://tie.test/", "tie.test", "/", "tie.test/", BLOCK),
        ("http://tie.test/", "tie.test", "/", "tie.test/", BLOCK),
        (f"://{'a.' * 50_000}com/de/", "a." * 50_000 + "com", "/de/", "com/de/", BLOCK),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rows = [
        (page_id, url, "mine", "mine") for page_id, (url, *_) in enumerate(expected)
    ]
    pages_df = local_frame(
        spark, rows, "page_id long, url string, host string, bad_rate string"
    )
    rules = [
        *URL_RULES,
        UrlRule(ALLOW, "tie.test", "/"),
        UrlRule(BLOCK, "tie.test", "/"),
    ]
    result_df = evaluate_urls(pages_df, local_frame(spark, [], OUTCOME_SCHEMA), rules)
    actual_df = result_df.orderBy("page_id").select(
        "url", "host", "path", "rule", "verdict"
    )
    assert list(map(tuple, actual_df.collect())) == expected
    assert not uses_python_udf(result_df)


def test_shrinking_host_rates_toward_domain_reduces_error(spark):
    rng = np.random.default_rng(1)
    domain_rates = rng.beta(1, 5, 60).clip(0.01)
    true_rates = {
        f"h{host}.d{domain}.co.uk": rng.beta(40 * rate, 40 * (1 - rate))
        for domain, rate in enumerate(domain_rates)
        for host in range(6)
    }
    labels = {
        host: (rng.random(6) < rate).tolist() for host, rate in true_rates.items()
    }
    labels |= {f"s{host}.spam.co.uk": [True] * 10 for host in range(5)}
    labels |= {"once.co.uk": [True, None], "often.co.uk": [True] * 40}
    labels |= {
        "honest.spam.co.uk": [False] * 60,
        "new.spam.co.uk:8080": [],
        "new.co.uk": [],
    }
    outcomes = [
        (f"http://{host}/", bad)
        for host, host_labels in labels.items()
        for bad in host_labels
    ]
    pages_df = local_frame(
        spark, [(f"http://{host}/x",) for host in labels], "url string"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = evaluate_urls(
            pages_df, local_frame(spark, outcomes, OUTCOME_SCHEMA), max_bad_rate=0.3
        )
        by_host = {row.host: row for row in result_df.collect()}

    blocked = {host for host, row in by_host.items() if row.verdict == BLOCK}
    assert {"often.co.uk", "s0.spam.co.uk"} <= blocked
    assert not {"once.co.uk", "new.co.uk", "honest.spam.co.uk"} & blocked
    assert by_host["new.spam.co.uk:8080"].bad_rate > by_host["new.co.uk"].bad_rate + 0.2
    smoothed_error = sum(
        (by_host[host].bad_rate - rate) ** 2 for host, rate in true_rates.items()
    )
    raw_error = sum(
        (np.mean(labels[host]) - rate) ** 2 for host, rate in true_rates.items()
    )
    assert smoothed_error < 0.85 * raw_error


def test_empty_tables(spark):
    empty_df = local_frame(spark, [], OUTCOME_SCHEMA)
    assert evaluate_urls(empty_df, empty_df).collect() == []
