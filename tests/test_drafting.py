"""Tests that compare drafted contracts with reference contracts not used during inference."""

import json

import pytest

from feedgate import Contract
from feedgate.contracts.model import FileFormat
from feedgate.profiling.drafting import draft_contract
from feedgate.queries.onboarding import draft_contract_from_files
from feedgate.queries.snapshot import Snapshot
from tests.support import collect_multiset


def family(field):
    type_name = field.data_type.typeName()
    return {"long": "integer", "float": "double", "decimal": "double"}.get(
        type_name, type_name
    )


@pytest.fixture(scope="module")
def drafts(spark, data_dir):
    """Return the result row, drafted contract and reference contract for each feed."""
    reference_contracts = Snapshot(spark, data_dir).contracts
    rows = draft_contract_from_files(spark, data_dir).collect()
    assert {row.dataset for row in rows} == set(reference_contracts) - {"branch"}
    return [
        (row, Contract.from_json(row.contract_json), reference_contracts[row.dataset])
        for row in rows
    ]


def test_detects_dialect_of_every_feed(drafts):
    for _, drafted, expected in drafts:
        for setting in ("file_format", "delimiter", "header", "encoding", "multiline"):
            assert getattr(drafted, setting) == getattr(expected, setting), (
                expected.dataset,
                setting,
            )


def test_infers_field_names_and_type_families(drafts):
    for _, drafted, expected in drafts:
        field_count = len(expected.cell_fields)
        common_fields, extra_fields = (
            drafted.fields[:field_count],
            drafted.fields[field_count:],
        )
        assert [*map(family, common_fields)] == [
            *map(family, expected.cell_fields)
        ], expected.dataset
        assert all(
            field.nullable and expected.file_format == FileFormat.JSON
            for field in extra_fields
        )
        if expected.file_format != FileFormat.FIXED and expected.header:
            assert [f.name for f in common_fields] == [
                f.name for f in expected.cell_fields
            ]


def test_inferred_fixed_width_layouts_parse_full_lines_correctly(
    spark, data_dir, drafts
):
    def split_line(line, layout):
        return [
            line[field.start - 1 :][: field.length].strip() for field in layout.fields
        ]

    for _, drafted, expected in drafts:
        if expected.file_format == FileFormat.FIXED:
            width = expected.fields[-1].start + expected.fields[-1].length - 1
            lines_df = Snapshot(spark, data_dir).landing.data_lines(
                expected.landing_folder
            )
            for line in collect_multiset(
                lines_df.where(f"length(line_text) = {width}"), "line_text"
            ):
                assert split_line(line, drafted) == split_line(line, expected)
            assert drafted.fields[-1].time_format == expected.fields[-1].time_format


def test_drafts_infer_dedup_key_and_accept_most_but_not_all_records(drafts):
    for row, drafted, _ in drafts:
        assert drafted.dedup_keys == (drafted.fields[0].name,)
        assert 0.7 * row.record_count < row.valid_count < row.record_count, row.dataset


def test_drafted_contract_ingests_its_source_files(site):
    # Synthetic order data.
    lines = [
        f'O{n:05d};"Shop; No. {n}";{n}.50;{"ab"[n % 2]};2026-01-02'
        for n in range(1, 100)
    ]
    site.land(
        {"a.csv": "\n".join(["Order No;Shop;Total;Kind;Day", *lines, "broken;;;c;"])}
    )
    draft = draft_contract(site.landing, "feed")
    assert [(field["name"], field["type"]) for field in draft.document["schema"]] == [
        ("order_no", "string"),
        ("shop", "string"),
        ("total", "decimal(18,2)"),
        ("kind", "string"),
        ("day", "date"),
    ]
    expected_rule = {"col": "kind", "rule": "in", "values": ["b", "a"], "support": 100}
    assert expected_rule in draft.document["validations"]
    result = site.ingest(Contract.from_json(json.dumps(draft.document)))
    assert (result.records, result.invalid_records) == (100, 100 - draft.valid_count)
    assert draft.valid_count == 99


def test_single_line_json_array_is_drafted_as_multiline(site):
    site.land({"a.json": json.dumps([{"id": n, "tags": {"a": n}} for n in range(3)])})
    drafted = draft_contract(site.landing, "feed").contract
    assert (drafted.multiline, [field.name for field in drafted.fields]) == (
        True,
        ["id", "tags"],
    )


def test_sparse_json_key_becomes_nullable_field_with_support_count(site):
    records = [{"note": "x", "id": n} if n < 3 else {"id": n} for n in range(10)]
    site.land({"a.json": "\n".join(map(json.dumps, records))})
    assert draft_contract(site.landing, "feed").document["schema"] == [
        {"name": "id", "type": "int", "nullable": False, "support": 10},
        {"name": "note", "type": "string", "nullable": True, "support": 3},
    ]


def test_returns_no_draft_for_files_without_records(site):
    site.land({"empty": "", "blank": "\n  \n"})
    assert draft_contract(site.landing, "feed") is None
