"""Tests for contract parsing, discovery and validation."""

import json

import pytest
from pyspark.sql.types import DecimalType, IntegerType, LongType, TimestampType

from feedgate import Contract, ContractError, MetadataFolder
from feedgate.contracts.inventory import (
    describe_contracts,
    describe_fields,
    find_problems,
)
from feedgate.contracts.model import FileFormat, ReadMode, WriteMode
from feedgate.contracts.types import parse_type
from feedgate.operators.custom_rules import LUHN
from feedgate.queries.snapshot import Snapshot
from tests.support import collect_multiset, contract, document


def make_metadata_folder(spark, folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(
            content if isinstance(content, str) else json.dumps(content)
        )
    return MetadataFolder.read(spark, str(folder))


@pytest.mark.parametrize(
    ("declared", "expected"),
    [
        (" Integer ", IntegerType()),
        ("BIGINT", LongType()),
        ("decimal(18, 2)", DecimalType(18, 2)),
        ("timestamp", TimestampType()),
    ],
)
def test_type_names_ignore_case_and_spaces(declared, expected):
    assert parse_type(declared) == expected


@pytest.mark.parametrize(
    "declared", ["long", "decimal", "decimal(9)", "decimal(2,3)", "decimal(39,0)"]
)
def test_rejects_unsupported_type_names(declared):
    with pytest.raises(ContractError, match="unknown type"):
        parse_type(declared)


def test_omitted_settings_use_defaults():
    feed = contract(header=None)
    assert (feed.delimiter, feed.header) == (",", True)
    assert (feed.encoding, feed.multiline) == ("UTF-8", False)
    assert (feed.read_mode, feed.write_mode) == (ReadMode.PERMISSIVE, WriteMode.APPEND)
    assert not (feed.strict_cells or feed.blank_as_null or feed.dedup_active)
    assert feed.bronze_table == "lake.intake.feed_bronze"


def test_accepts_spark_style_option_values():
    feed = contract(
        file_format="Delimited",
        mode="failfast",
        header="False",
        delimiter="\\t",
        ingestion={"write_mode": "ErrorIfExists"},
    )
    assert (feed.file_format, feed.read_mode) == (
        FileFormat.DELIMITED,
        ReadMode.FAILFAST,
    )
    assert (feed.header, feed.delimiter, feed.write_mode) == (
        False,
        "\t",
        WriteMode.ERROR,
    )


def test_schema_adds_not_null_rules_to_fixed_width_layout():
    layout = [
        {"name": name, "type": "string", "start": 1, "length": 2}
        for name in ("id", "name")
    ]
    feed = contract("id:string! name:string", file_format="fixed", fixed_layout=layout)
    assert [rule.error_text for rule in feed.rules] == ["id:NOT_NULL"]


def test_read_mode_applies_to_delimited_files_only():
    assert (
        contract(file_format="json", mode="FAILFAST").read_mode == ReadMode.PERMISSIVE
    )


@pytest.mark.parametrize(
    ("keys", "order", "active"),
    [
        (["id"], "name", True),
        (["id"], "_ingest_ts", True),
        (["id"], "Name", False),
        (["id"], None, False),
        ([], "name", False),
    ],
)
def test_dedup_requires_keys_and_case_sensitive_order_column(keys, order, active):
    assert (
        contract(ingestion={"dedup_keys": keys, "dedup_order_col": order}).dedup_active
        is active
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"landing_path": None}, "missing key landing_path"),
        ({"target": {"catalog": "lake"}}, "missing key schema"),
        ({"file_format": "xml"}, "'xml' is none of"),
        ({"file_format": "fixed"}, "missing key fixed_layout"),
        ({"schema": []}, "no fields"),
        ({"schema": "id"}, "expected a list"),
        (
            {"schema": [{"name": "_run_id", "type": "string"}]},
            "reserved column _run_id",
        ),
        ({"header": "maybe"}, "true or false"),
        ({"delimiter": ""}, "delimiter is empty"),
        ({"validations": [{"col": "id", "rule": "NOT_NULL"}]}, "unknown rule"),
        ({"validations": [{"col": "id", "rule": "regex"}]}, "lacks pattern"),
        ({"validations": [{"col": "ids", "rule": "not_null"}]}, "unknown column ids"),
        (
            {"ingestion": {"dedup_keys": ["key"], "dedup_order_col": "id"}},
            "unknown column key",
        ),
        ({"ingestion": {"silver_mode": "upsert"}}, "needs dedup_keys"),
        ({"ingestion": {"dedup_scope": "batch"}}, "use silver_mode"),
        (
            {
                "ingestion": dict(
                    silver_mode="history", dedup_keys=["id"], dedup_order_col="name"
                )
            },
            "needs a time field",
        ),
        ({"bind_by_name": True, "header": False}, "with a header"),
    ],
)
def test_rejects_invalid_contracts(change, complaint):
    with pytest.raises(ContractError, match=complaint):
        contract(**change)


@pytest.mark.parametrize("text", ["", "{", "[]", "null"])
def test_contract_must_be_single_json_object(text):
    with pytest.raises(ContractError):
        Contract.from_json(text)


def test_only_top_level_json_files_are_active(spark, tmp_path):
    files = {
        "b [old].JSON": document(dataset="second"),
        "a.json": document(dataset="first"),
        "a.json.bak": document(dataset="backup"),
        "drafts/c.json": "unfinished",
    }
    metadata = make_metadata_folder(spark, tmp_path, files)
    assert [feed.dataset for feed in metadata.contracts()] == ["first", "second"]


def test_discovers_drafts_recursively(spark, tmp_path):
    (tmp_path / "drafts/2026").mkdir(parents=True)
    (tmp_path / "drafts/2026/bad.json").write_text("unfinished")
    assert (
        MetadataFolder.read(spark, str(tmp_path)).text("drafts/2026/bad.json")
        == "unfinished"
    )


def test_rejects_folder_without_contracts(spark, tmp_path):
    metadata = MetadataFolder.read(spark, str(tmp_path / "missing"))
    with pytest.raises(ContractError, match="holds no contract"):
        metadata.contracts()
    with pytest.raises(ContractError, match="holds no contract"):
        describe_contracts(metadata)


def test_malformed_contract_does_not_block_selecting_another_dataset(spark, tmp_path):
    metadata = make_metadata_folder(
        spark, tmp_path, {"a.json": document(), "b.json": "{"}
    )
    assert [feed.dataset for feed in metadata.contracts("feed")] == ["feed"]
    with pytest.raises(ContractError, match="b.json: not JSON"):
        metadata.contracts()


def test_rejects_duplicate_contracts_for_dataset(spark, tmp_path):
    metadata = make_metadata_folder(
        spark, tmp_path, {"a.json": document(), "b.json": document()}
    )
    with pytest.raises(ContractError, match="already has a contract"):
        metadata.contracts()


def test_reports_each_problem_once_per_file(spark, tmp_path):
    rules = [
        {"col": "ID", "rule": "in", "values": []},
        {"col": "gone", "rule": "regex"},
        {"col": "gone", "rule": "luhn"},
        {"rule": "expr", "expression": None},
    ]
    files = {
        "many.json": document(
            "id:long", file_format="XML", landing_path=None, validations=rules
        ),
        "trailing.json": json.dumps(document()) + " and more",
        "array.json": [document()],
        "sound.json": document(),
    }
    problems_df = find_problems(make_metadata_folder(spark, tmp_path, files))
    actual = collect_multiset(
        problems_df, "substring_index(contract_path, '/', -1)", "problem", "detail"
    )
    assert sorted(actual.elements()) == [
        ("array.json", "NOT_JSON", ""),
        ("many.json", "MISSING_KEY", "landing_path"),
        ("many.json", "MISSING_SETTING", "expression"),
        ("many.json", "MISSING_SETTING", "pattern"),
        ("many.json", "UNKNOWN_COLUMN", "gone"),
        ("many.json", "UNKNOWN_FORMAT", "XML"),
        ("many.json", "UNKNOWN_RULE", "luhn"),
        ("many.json", "UNKNOWN_TYPE", "id"),
        ("sound.json", "OK", ""),
        ("trailing.json", "NOT_JSON", ""),
    ]


def test_custom_rule_kind_is_recognized_only_when_passed(spark, tmp_path):
    contract_dict = document(validations=[{"col": "name", "rule": "luhn"}])
    metadata = make_metadata_folder(spark, tmp_path, {"a.json": contract_dict})
    assert metadata.contracts(extra_kinds={"luhn": LUHN})[0].validations[0].kind is LUHN
    assert collect_multiset(find_problems(metadata, {"luhn": LUHN}), "problem") == {
        "OK": 1
    }
    with pytest.raises(ContractError, match="unknown rule 'luhn'"):
        metadata.contracts()


def test_inventory_matches_parsed_contracts(spark, data_dir):
    snapshot = Snapshot(spark, data_dir)
    contracts = snapshot.contracts.values()
    columns = (
        "dataset silver_table field_delimiter has_header read_mode dedup_active".split()
    )
    assert set(collect_multiset(describe_contracts(snapshot.metadata), *columns)) == {
        (c.dataset, c.silver_table, c.delimiter, c.header, c.mode.value, c.dedup_active)
        for c in contracts
    }
    columns = ("dataset", "field_name", "field_type", "is_nullable", "start_pos")
    assert set(collect_multiset(describe_fields(snapshot.metadata), *columns)) == {
        (c.dataset, f.name, f.data_type.simpleString(), f.nullable, f.start)
        for c in contracts
        for f in c.fields
    }
