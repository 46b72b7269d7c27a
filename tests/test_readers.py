"""Tests for reading each file format from both landing folders and captured tables.

The malformed records in this module are synthetic test data.
"""

import gzip
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from feedgate import FolderLanding
from feedgate.operators.lines import get_first_lines
from feedgate.storage.scratch import checkpoint_with_metrics
from tests.support import (
    utc_timestamp,
    collect_multiset,
    make_captured_landing,
    contract,
    get_executed_plan,
    session_settings,
)

PEOPLE_FIELDS = "id:int name:string seen:timestamp"
MALFORMED_CSV = (
    "id,name,seen\n1,Ana,2026-01-02\nx,Bo,\n\n   \n3,Cy\n4,Di,,extra\n5,Ed,soon\n"
)


@pytest.fixture(params=["folder", "captured"])
def read(request, spark, site):
    def scan(feed_contract, *contents):
        files = {f"file {i}.txt": content for i, content in enumerate(contents)}
        site.land(files)
        landing = (
            site.landing
            if request.param == "folder"
            else make_captured_landing(spark, files, "feed")
        )
        return landing.scan(feed_contract).drop("_source_file")

    return scan


def make_fixed_width_contract(*fields, **settings):
    """Build a fixed-width contract from (name, length, type, options) tuples in layout order."""
    layout, start = [], 1
    for name, length, type_name, options in fields:
        layout.append(
            {
                "name": name,
                "start": start,
                "length": length,
                "type": type_name,
                **options,
            }
        )
        start += length
    return contract(file_format="fixed", fixed_layout=layout, **settings)


def test_permissive_keeps_malformed_records_with_nulls(read):
    assert collect_multiset(read(contract(PEOPLE_FIELDS), MALFORMED_CSV)) == Counter(
        [(1, "Ana", utc_timestamp("2026-01-02")), (None, "Bo", None)]
        + [(3, "Cy", None), (4, "Di", None), (5, "Ed", None)]
    )


def test_dropmalformed_is_unaffected_by_column_pruning(read):
    valid_df = read(contract(PEOPLE_FIELDS, mode="DROPMALFORMED"), MALFORMED_CSV)
    assert collect_multiset(valid_df, "name") == {"Ana": 1}
    assert valid_df.count() == 1


def test_declared_corrupt_record_field_does_not_consume_input_column(read):
    df = read(
        contract("id:int _corrupt_record:string name:string seen:timestamp"),
        MALFORMED_CSV,
    )
    assert df.columns == ["id", "_corrupt_record", "name", "seen"]
    assert set(collect_multiset(df, "_corrupt_record")) == {
        None,
        "x,Bo,",
        "3,Cy",
        "4,Di,,extra",
        "5,Ed,soon",
    }
    assert df.where("_corrupt_record IS NOT NULL").count() == 4


def test_only_first_non_blank_line_of_each_file_is_header(read):
    df = read(
        contract(), "\n  \nid,name\n1,Ana\nid,name\n", "2,Bo\n3,Cy\n", "id,name\n", ""
    )
    assert collect_multiset(df) == Counter([(1, "Ana"), (None, "name"), (3, "Cy")])


@pytest.mark.parametrize("delimiter", ["|", "\t", "::"])
def test_preserves_quoted_delimiters_and_whitespace(read, delimiter):
    lines = ['1,"a,b"', '2,"say \\"hi\\""', "3, padded ", '4,""'] * 2
    feed_contract = contract(delimiter=delimiter, header=False)
    df = read(feed_contract, "\n".join(lines).replace(",", delimiter))
    assert collect_multiset(df, "name") == {
        f"a{delimiter}b": 2,
        'say "hi"': 2,
        " padded ": 2,
        None: 2,
    }


@pytest.mark.parametrize("line_end", ["\r\n", "\n", "\r"])
def test_decodes_files_with_declared_encoding(read, line_end):
    text = line_end.join(["id;name", "1;Zoë", "", "2;Ñandú", ""])
    df = read(
        contract(delimiter=";", encoding="ISO-8859-1"), text.encode("latin-1"), b""
    )
    assert collect_multiset(df) == Counter([(1, "Zoë"), (2, "Ñandú")])


def test_multiline_quoted_field_is_not_split_into_records(read):
    long_note = 'line, \\"quoted\\"\n' * 20_000
    text = f'id,name\n1,"first\n\n2,fake\n"\n\n3,it"s\n4,"{long_note}"'
    assert collect_multiset(read(contract(multiline=True), text)) == Counter(
        [(1, "first\n\n2,fake\n"), (3, 'it"s'), (4, long_note.replace("\\", ""))]
    )


JSON_LINES = [
    '{"name": "Ana", "id": 1, "seen": "2026-01-02T03:00:00+02:00", "other": {"id": 9}}',
    '{"id": 2, "name": {"a":[1,true]}, "seen": 86400}',
    '{"id": 3, "Name": "Cy", "seen": "soon"}',
    '{"id": 4, "name": "cut sho',
    "not json",
    " \t",
]


def test_json_keys_are_case_sensitive_and_malformed_lines_yield_null_rows(read):
    assert collect_multiset(
        read(contract(PEOPLE_FIELDS, file_format="json"), "\n".join(JSON_LINES))
    ) == {
        (1, "Ana", utc_timestamp("2026-01-02 01:00")): 1,
        (2, '{"a":[1,true]}', utc_timestamp("1970-01-02")): 1,
        (3, None, None): 1,
        (None, None, None): 2,
    }


def test_malformed_json_detection_is_unaffected_by_column_pruning(read):
    df = read(
        contract(PEOPLE_FIELDS, file_format="json", strict_cells=True),
        "\n".join(JSON_LINES),
    )
    assert set(collect_multiset(df, "_corrupt_record")) == {None, *JSON_LINES[2:5]}


@pytest.mark.parametrize("strict_cells", [False, True])
def test_json_documents_yield_one_row_per_object(read, strict_cells):
    documents = [
        '\ufeff[\n {"id": 1, "seen": "soon", "name": "Ana"},\n {"id": 2}\n]',
        '{\n"id": 3\n}',
        '[{"id": 4}, {"id": 5}, {"i',
        "[\n]",
        "",
    ]
    feed_contract = contract(
        PEOPLE_FIELDS, file_format="json", multiline=True, strict_cells=strict_cells
    )
    df = read(feed_contract, *documents)
    assert collect_multiset(df, "id", "name") == Counter(
        [(1, "Ana"), (2, None), (3, None), (None, None)]
    )
    if strict_cells:
        assert collect_multiset(df.where("_corrupt_record IS NOT NULL"), "id") == {
            1: 1,
            None: 1,
        }


def test_fixed_width_uses_character_offsets_and_keeps_all_lines(read):
    feed_contract = make_fixed_width_contract(
        ("kept", 3, "string", {}), ("trimmed", 4, "string", {"trim": True})
    )
    assert collect_multiset(
        read(feed_contract, "é🌱  b  rest\n\nabc\td\nab\n")
    ) == Counter(
        [
            ("é🌱  b  rest", "é🌱 ", "b"),
            ("", "", ""),
            ("abc\td", "abc", "\td"),
            ("ab", "ab", ""),
        ]
    )


@pytest.mark.parametrize(
    ("type_name", "time_format", "readings"),
    [
        ("int", None, {"+7": 7, "2.9": 2, "x3": None, "9999999999": None, "": None}),
        (
            "decimal(5,2)",
            None,
            {"-.125": Decimal("-0.13"), "5.": 5, "1,5": None, "1e3": None},
        ),
        (
            "decimal(5,2)",
            None,
            {"25e-02": Decimal("0.25"), "1e-999999999": 0, "1E999999": None},
        ),
        ("boolean", None, {"Y": True, "no": False, "maybe": None}),
        ("double", None, {"6.2E-3": 0.0062, "par": None}),
        (
            "date",
            "yyyyMMdd",
            {"20260228": date(2026, 2, 28), "20260230": None, "2026021": None},
        ),
        (
            "timestamp",
            "dd/MM/yyyy HH:mm",
            {"02/01/2026 03:04": utc_timestamp("2026-01-02 03:04"), "x": None},
        ),
    ],
)
def test_unparseable_fixed_width_cells_are_null(read, type_name, time_format, readings):
    feed_contract = make_fixed_width_contract(
        ("value", 16, type_name, {"trim": True, "format": time_format})
    )
    df = read(feed_contract, "".join(f"{text:>16}\n" for text in readings))
    assert dict(list(collect_multiset(df, "trim(_raw_line)", "value"))) == readings


def test_strict_fixed_width_reads_blanks_as_null_and_flags_cast_failures(read):
    fields = [("id", 2, "string", {"trim": True}), ("count", 2, "int", {})]
    df = read(
        make_fixed_width_contract(*fields, blank_as_null=True, strict_cells=True),
        "  12\nab  \ncdxx\n",
    )
    assert collect_multiset(df, "id", "count", "_corrupt_record") == Counter(
        [(None, 12, None), ("ab", None, None), ("cd", None, "cdxx")]
    )


def test_naive_timestamps_parse_as_utc_regardless_of_session_timezone(spark, read):
    feed_contracts = (
        make_fixed_width_contract(("seen", 19, "timestamp", {})),
        contract("seen:timestamp", header=False),
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        for feed_contract in feed_contracts:
            assert collect_multiset(
                read(feed_contract, "2026-01-02 03:04:05"), "seen"
            ) == {utc_timestamp("2026-01-02 03:04:05"): 1}
        assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_field_names_can_contain_dots_or_match_internal_columns(read):
    df = read(contract("a.b:int file_path:string value:int", header=False), "1,x,2")
    assert (df.columns, collect_multiset(df)) == (
        ["a.b", "file_path", "value"],
        {(1, "x", 2): 1},
    )


def test_empty_folder_yields_no_rows(read):
    assert collect_multiset(read(contract())) == {}


def test_lineage_preserves_special_characters_in_file_names(site):
    names = [
        "a b.csv",
        "d'été+%41.csv",
        "copy[2].csv",
        "{x}*?.TXT",
        "no_extension",
        "k=v#1",
    ]
    site.land(
        {
            name: "id,name\n1,Ana\n"
            for name in [*names, "_hidden", ".hidden", "k=v/below"]
        }
    )
    assert collect_multiset(site.landing.scan(contract()), "_source_file") == Counter(
        f"/landing/feed/{name}" for name in names
    )


def test_listing_includes_empty_and_hidden_files_but_skips_in_progress_copies(site):
    site.land({"empty": "", "_marker": "x", "k=v/below": "x", "big.csv._COPYING_": "x"})
    entries_df = site.landing.entries(["/landing/feed/", "/landing/missing/"])
    assert collect_multiset(entries_df, "file_name", "file_size", "is_dir") == Counter(
        [("empty", 0, False), ("_marker", 1, False), ("k=v", 0, True)]
    )


def test_compression_is_inferred_from_file_extension(site):
    site.land({"a.csv.gz": gzip.compress(b"id,name\n1,Ana\n")})
    assert collect_multiset(site.landing.scan(contract()), "name") == {"Ana": 1}


def test_reads_all_files_when_backlog_exceeds_batch_size(spark, site):
    site.land({f"{i}.csv": f"id,name\n{i},x\n" for i in range(5)})
    landing = FolderLanding(spark, str(site.root), files_per_batch=2)
    assert collect_multiset(landing.scan(contract()), "id") == Counter(range(5))


def test_large_file_is_split_across_partitions_and_preserves_line_order(spark, site):
    lines = ["id,name", *(f"{i},x" for i in range(20_000))]
    site.land({"big.csv": "\n".join(lines)})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        records_df = site.landing.scan(contract())
        lines_df = site.landing.lines(["/landing/feed/"])
        assert len(collect_multiset(records_df, "spark_partition_id()")) > 4
        assert collect_multiset(records_df, "id") == Counter(range(20_000))
        assert [
            text
            for _, text in sorted(collect_multiset(lines_df, "line_no", "line_text"))
        ] == lines
        assert collect_multiset(get_first_lines(lines_df), "line_text") == {
            "id,name": 1
        }


def test_filtering_on_parsed_fields_does_not_parse_twice(spark):
    df = make_captured_landing(spark, {"a": MALFORMED_CSV}, "feed").scan(
        contract(PEOPLE_FIELDS, mode="DROPMALFORMED")
    )
    assert get_executed_plan(df.where("id > 0 AND name <> ''")).count("from_csv(") == 1


@pytest.mark.parametrize(
    "settings", [{}, {"multiline": True}, {"encoding": "ISO-8859-1"}]
)
def test_bind_by_name_resolves_columns_from_each_file_header(read, settings):
    files = [
        "id,name,seen\n1,Ana,2026-01-02\nid,name,seen\n",
        '\n"Name", ID ,tier\n"Bo, \\"Jr\\"",2,gold\n\n',
        "name\nCy\n",
        "id,name,seen\n",
        "",
    ]
    assert collect_multiset(
        read(contract(PEOPLE_FIELDS, bind_by_name=True, **settings), *files)
    ) == Counter(
        [
            (1, "Ana", utc_timestamp("2026-01-02")),
            (2, 'Bo, "Jr"', None),
            (None, "Cy", None),
        ]
    )


def test_bind_by_name_validates_against_file_header_and_preserves_raw_corrupt_records(
    read,
):
    feed_contract = contract(bind_by_name=True, strict_cells=True)
    assert collect_multiset(
        read(
            feed_contract,
            "\ufeffname,tier,id\nAna,gold,1\nBo,gold\nCy,,3,more\nDi,,x\n",
        )
    ) == {
        (1, "Ana", None): 1,
        (None, "Bo", "Bo,gold"): 1,
        (3, "Cy", "Cy,,3,more"): 1,
        (None, "Di", "Di,,x"): 1,
    }


@pytest.mark.parametrize("strict_cells", [False, True])
@pytest.mark.parametrize("form", ["line", "object", "array"])
def test_json_truncated_at_any_offset_yields_one_null_row(read, form, strict_cells):
    document = '{"seen": "soon", "id": 1, "name": {"a": ["b", 2]}, "more": "text"}'
    if form == "array":
        document = f'[{document}, {{"id": 2}}]'
    prefixes = [document[:length] for length in range(1, len(document))]
    feed_contract = contract(
        PEOPLE_FIELDS,
        file_format="json",
        multiline=form != "line",
        strict_cells=strict_cells,
    )
    assert collect_multiset(read(feed_contract, *prefixes), "id", "name", "seen") == {
        (None, None, None): len(prefixes)
    }


def test_captured_feed_is_repartitioned_only_when_small(spark):
    landing = make_captured_landing(
        spark, {"a": "\n".join(f"{n},x" for n in range(9_000))}, "feed"
    )
    feed_contract = contract(header=False)
    files_df = checkpoint_with_metrics(landing.listing)
    small_df, large_df = (
        landing.records(feed_contract, files_df, size) for size in (10**8, 10**14)
    )
    assert (
        collect_multiset(small_df, "id")
        == collect_multiset(large_df, "id")
        == Counter(range(9_000))
    )
    assert ("hashpartitioning" in get_executed_plan(small_df)) == (
        spark.sparkContext.defaultParallelism > 1
    )
    assert "hashpartitioning" not in get_executed_plan(large_df)


@pytest.mark.parametrize("strict_cells", [False, True])
def test_json_document_with_trailing_content_yields_one_null_row(read, strict_cells):
    feed_contract = contract(
        "id:int", file_format="json", multiline=True, strict_cells=strict_cells
    )
    malformed_documents = [
        '{"id":1}\n{"id":2}\n{"id":3}',
        '{"id":1},{"id',
        '[{"id":1}][{"id',
        '{"id":1}}',
    ]
    df = read(feed_contract, *malformed_documents, ' [{"id":9}]\n')
    assert collect_multiset(df, "id") == {None: len(malformed_documents), 9: 1}
    if strict_cells:
        assert collect_multiset(df, "_corrupt_record") == Counter(
            [*malformed_documents, None]
        )


@pytest.mark.parametrize(
    ("multiline", "strict"), [(False, False), (True, False), (True, True)]
)
def test_json_number_formatting_is_preserved_in_string_fields(read, multiline, strict):
    fields = "id:string rate:double payload:string"
    feed_contract = contract(
        fields, file_format="json", multiline=multiline, strict_cells=strict
    )
    payload = '{"amount":12345678901234567890.12,"more":[1e3,-0,7,"a\\"2.50"]}'
    record = f'{{"id":1.50,"rate":2.50,"payload":{payload}}}'
    assert collect_multiset(
        read(feed_contract, f"[{record}]" if multiline else record),
        "id",
        "rate",
        "payload",
    ) == {("1.50", 2.5, payload): 1}


@pytest.mark.parametrize("encoding", ["windows-1252", "GB18030", "UTF-16"])
def test_bind_by_name_uses_declared_encoding(read, encoding):
    content = "name,id\r\nZoë €,1\r\n".encode(encoding)
    assert collect_multiset(
        read(contract(bind_by_name=True, encoding=encoding), content)
    ) == {(1, "Zoë €"): 1}


def test_bind_by_name_splits_large_latin1_file_across_partitions(spark, site):
    lines = ["name,id", *(f"Ñandú,{i}" for i in range(20_000))]
    site.land({"big.csv": "\n".join(lines).encode("latin-1")})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        records_df = site.landing.scan(
            contract(bind_by_name=True, encoding="ISO-8859-1")
        )
        assert len(collect_multiset(records_df, "spark_partition_id()")) > 4
        assert collect_multiset(records_df, "id", "name") == {
            (i, "Ñandú"): 1 for i in range(20_000)
        }


def test_json_number_formatting_is_preserved_for_each_literal_in_isolation(read):
    numbers = ["-0", "-0.0", "1e3", "1E-7", "1e999", "-1e999", "1e-999", "7", "1" * 30]
    templates = ["%s", "[%s]", "[true,%s]", '{"a":%s}']
    values = [template % number for template in templates for number in numbers]
    lines = "\n".join(f'{{"id":1,"name":{value}}}' for value in values)
    assert collect_multiset(
        read(contract(file_format="json"), lines), "name"
    ) == Counter(values)
