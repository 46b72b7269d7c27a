"""End-to-end CLI tests, from initial setup to reporting. All records are synthetic."""

import json

import pytest

from feedgate.cli import main
from feedgate.contracts.starters import Deployment
from feedgate.operators.custom_rules import LUHN
from tests.support import collect_multiset, document

RULE_KINDS = {"luhn": LUHN}


@pytest.fixture
def feedgate(spark, site, capsys):
    """Provide a CLI runner that fills in named path options and returns (exit code, stdout)."""
    paths = {
        "metadata": site.root / "metadata",
        "store": site.root / "store",
        "mount": site.root,
    }

    def run_command(command, *extra_args):
        name, *options = command.split()
        exit_code = main(
            [name, *[f"--{option}={paths[option]}" for option in options], *extra_args],
            spark,
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_workflow_from_setup_to_reports(site, feedgate):
    assert feedgate("setup metadata store")[0] == 0
    assert feedgate("check metadata")[0] == 0
    site.land({"a.csv": "header\nU1,Ana,,30,\nU2,Bo,,125,"}, "customer")
    exit_code, stdout = feedgate(
        "run metadata store mount", "--mode=one", "--dataset=customer"
    )
    assert (exit_code, json.loads(stdout)["invalid_records"]) == (0, 1)
    assert len(list((site.root / "archive/customer").iterdir())) == 1

    path = site.root / "metadata/customer.json"
    strict_json = path.read_text()
    silver = site.store.table("lake.intake.customer_silver")
    path.write_text(strict_json.replace("120", "130"))
    (site.root / "metadata/drafts").mkdir()
    (site.root / "metadata/drafts/adults.json").write_text(
        strict_json.replace("120", "29")
    )
    exit_code, stdout = feedgate(
        "preview metadata store", "--dataset=customer", "--draft=drafts/adults.json"
    )
    assert (exit_code, json.loads(stdout)["row_count"]) == (0, 2)
    assert feedgate("purge metadata store", "--dataset=customer")[0] == 0
    assert feedgate("replay metadata store", "--dataset=customer")[0] == 0
    exit_code, stdout = feedgate("compact store", f"--table={silver.name}")
    assert (exit_code, [json.loads(stdout)["superseded"]]) == (
        0,
        silver.superseded_folders(),
    )
    assert collect_multiset(silver.read(), "name") == {"Ana": 1, "Bo": 1}
    path.write_text(strict_json)
    assert feedgate("rebuild metadata store", "--dataset=customer")[0] == 0
    assert collect_multiset(silver.read(), "name") == {"Ana": 1}

    site.land({"b.csv": "customer_id,name,email,age\n"}, "customer")
    assert feedgate("report metadata store mount")[0] == 0
    assert collect_multiset(
        site.store.table("reports.header_drift").read(), "column_name"
    ) == {"created_ts": 1}
    diagnoses = collect_multiset(
        site.store.table("reports.feed_health").read(), "diagnosis"
    )
    assert diagnoses == {"BACKLOG": 1, "NO_FILES": 2}


def test_failures_return_exit_code_one(site, feedgate):
    assert feedgate("run metadata store mount")[0] == 1
    (site.root / "metadata/drafts").mkdir(parents=True)
    (site.root / "metadata/feed.json").write_text(json.dumps(document(mode="FAILFAST")))
    (site.root / "metadata/drafts/next.json").write_text("{")
    site.land({"a": "id,name\none,Ana"})
    exit_code, stdout = feedgate("run metadata store mount", "--stop-on-failure")
    assert (exit_code, json.loads(stdout)["failed_files"]) == (1, 1)
    exit_code, stdout = feedgate("check metadata")
    assert exit_code == 1 and "NOT_JSON" in stdout


def test_draft_prints_a_contract(site, feedgate):
    assert feedgate("draft mount", "--dataset=feed")[0] == 1
    site.land({"a": "id|name\n1|Ana\n22|Bo"})
    exit_code, stdout = feedgate("draft mount", "--dataset=feed")
    assert (exit_code, json.loads(stdout)["delimiter"]) == (0, "|")


def test_check_detects_invalid_regex_rule(site, feedgate):
    (site.root / "metadata").mkdir()
    invalid_rule = {"col": "name", "rule": "regex", "pattern": "("}
    (site.root / "metadata/feed.json").write_text(
        json.dumps(document(validations=[invalid_rule]))
    )
    assert feedgate("check metadata")[0] == 1


def test_catalog_run_with_custom_rule_and_deferred_archiving(spark, site, feedgate):
    target = Deployment(catalog="spark_catalog", schema="by_command").place("feed")[
        "target"
    ]
    contract_dict = document(target=target, validations=[{"col": "id", "rule": "luhn"}])
    (site.root / "metadata").mkdir()
    (site.root / "metadata/feed.json").write_text(json.dumps(contract_dict))
    site.land({"a": "id,name\n18,Ana\n19,Bo"})
    options = ("--namespace=by_command", f"--rule-kinds={__name__}:RULE_KINDS")
    assert feedgate("run metadata mount", *options, "--no-archive")[0] == 0
    assert collect_multiset(spark.table("by_command.feed_silver"), "name") == {"Ana": 1}
    assert (site.root / "landing/feed/a").exists()
    assert feedgate("archive metadata mount", *options)[0] == 0
    assert not (site.root / "landing/feed/a").exists()
