"""Tests that streaming matches batch results, including replay after a partial micro-batch failure."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from feedgate import ContractError, Layer, Validator
from feedgate.operators.frames import local_frame
from feedgate.storage.folders import FolderTable
from feedgate.storage.ledger import AUDIT_TABLE, REGISTRY_TABLE
from feedgate.streaming.batches import StreamConfig
from feedgate.streaming.ingest import ingest_lines
from feedgate.streaming.quality import track_daily_quality
from feedgate.streaming.upsert import upsert_rows
from tests.support import utc_timestamp, collect_multiset, contract


def make_manifest_provider(spark, **line_counts):
    manifest_rows = [
        (f"/landing/feed/{name}", 99, count) for name, count in line_counts.items()
    ]
    return lambda: local_frame(
        spark, manifest_rows, "file_path string, file_size long, line_count long"
    )


@pytest.fixture
def stream(spark, tmp_path, monkeypatch):
    """Return a micro-batch runner that fails the second batch once, after it writes the `dies_after` table."""
    source_dir = str(tmp_path / "inbox")
    stream_config = StreamConfig(str(tmp_path / "progress"))

    def inject_failure(write_method, table_suffix):
        def write_then_fail(table, *args):
            result = write_method(table, *args)
            if table.name.endswith(table_suffix):
                raise InterruptedError("made-up crash")
            return result

        return write_then_fail

    def run_batches(start_query, schema, batches, dies_after):
        def run_query():
            start_query(
                spark.readStream.schema(schema).parquet(source_dir), stream_config
            ).awaitTermination()

        for batch_index, rows in enumerate(batches):
            local_frame(spark, rows, schema).write.mode("append").parquet(source_dir)
            if batch_index == 1:
                with monkeypatch.context() as patcher:
                    for method_name in ("append", "replace", "rewrite"):
                        failing_write = inject_failure(
                            getattr(FolderTable, method_name), dies_after
                        )
                        patcher.setattr(FolderTable, method_name, failing_write)
                    with pytest.raises(StreamingQueryException, match="made-up crash"):
                        run_query()
            run_query()

    return run_batches


@pytest.mark.parametrize("dies_after", ["bronze", "silver", "audit", "registry"])
def test_streamed_lines_are_stored_and_audited_exactly_once(
    spark, site, stream, dies_after
):
    manifest_provider = make_manifest_provider(spark, a=2, b=3)
    layers = site.layers(contract(header=False, mode="DROPMALFORMED"))
    ignored_paths = [
        "/landing/feed/_hidden",
        "/landing/feed/k=v/below",
        "/landing/other/a",
    ]
    stream(
        lambda lines_df, stream_config: ingest_lines(
            lines_df, layers, stream_config, manifest_provider
        ),
        "file_path string, line_text string",
        [
            [
                ("/landing/feed/a", "1,Ana"),
                *[(path, "9,stray") for path in ignored_paths],
            ],
            [
                ("/landing/feed/a", "1,Ana"),
                *[("/landing/feed/b", line) for line in (",Bo", "x,y,z")],
            ],
            [("/landing/feed/b", "3,Cy")],
        ],
        dies_after,
    )
    site.land({"a": "1,Ana\n1,Ana"})
    assert site.ingest(layers.contract).processed_files == 0
    assert all(
        collect_multiset(df) == collect_multiset(layers.stored(layer))
        for layer, df in layers.committed().items()
    )
    assert [collect_multiset(layers.stored(layer), "name") for layer in Layer] == [
        {"Ana": 2, "Bo": 1, "Cy": 1},
        {"Ana": 2, "Cy": 1},
        {"Bo": 1},
    ]
    assert site.logged(AUDIT_TABLE, "valid_count", "invalid_count") == Counter(
        [("a", 1, 0), ("a", 1, 0), ("b", 0, 1), ("b", 1, 0)]
    )
    assert collect_multiset(layers.bronze.read(), "_run_id") == collect_multiset(
        site.ledger.read(AUDIT_TABLE), "run_id"
    )
    assert site.logged(REGISTRY_TABLE, "status", "file_size") == Counter(
        (name, status, 99) for name in "ab" for status in ("DISCOVERED", "PROCESSED")
    )


def test_partially_streamed_file_is_reprocessed_by_next_batch_run(spark, site, stream):
    layers = site.layers(contract(header=False))
    manifest_provider = make_manifest_provider(spark, a=3)
    stream(
        lambda lines_df, stream_config: ingest_lines(
            lines_df, layers, stream_config, manifest_provider
        ),
        "file_path string, line_text string",
        [[("/landing/feed/a", "1,Ana")]],
        dies_after=None,
    )
    assert site.logged(REGISTRY_TABLE, "status") == {("a", "DISCOVERED"): 1}
    site.land({"a": "1,Ana\n2,Bo\n3,Cy"})
    site.ingest(layers.contract)
    assert collect_multiset(layers.committed()[Layer.SILVER], "name") == Counter(
        ["Ana", "Bo", "Cy"]
    )


def test_streaming_rejects_feeds_requiring_whole_files(spark, site):
    with pytest.raises(ContractError, match="need whole files"):
        ingest_lines(
            spark.range(0),
            site.layers(contract(header=True)),
            StreamConfig("unused"),
            list,
        )


def test_streaming_rejects_non_append_write_mode(spark, site):
    error_mode_layers = site.layers(
        contract(header=False, ingestion={"write_mode": "error"})
    )
    with pytest.raises(ContractError, match="only append"):
        ingest_lines(spark.range(0), error_mode_layers, StreamConfig("unused"), list)


@pytest.mark.parametrize("dies_after", ["silver", "quarantine"])
def test_upsert_is_idempotent_on_replay_and_keeps_latest_records(
    site, stream, dies_after
):
    dedup_config = {"dedup_keys": ["id"], "dedup_order_col": "day"}
    layers = site.layers(contract("id:int! day:int", ingestion=dedup_config))
    ingest_ts = utc_timestamp("2026-01-01")
    batches = [[(1, 5), (2, 1)], [(1, 3), (2, 2), (None, 1)], [(3, None)]]
    stream(
        lambda df, stream_config: upsert_rows(df, layers, stream_config),
        "id int, day int, _ingest_ts timestamp",
        [[(*row, ingest_ts) for row in batch] for batch in batches],
        dies_after,
    )
    assert collect_multiset(
        layers.silver.read(), "id", "day", "versions_seen"
    ) == Counter([(1, 5, 2), (2, 2, 2), (3, None, 1)])
    assert collect_multiset(layers.quarantine.read(), "_errors") == {
        ("id:NOT_NULL",): 1
    }


def test_daily_quality_includes_arbitrarily_late_rows(site, stream):
    metrics_table = site.store.table("quality")
    validator = Validator(contract("id:int!").rules)
    january_ts = utc_timestamp("2026-01-01 23:59:59")
    june_ts = utc_timestamp("2026-06-01")
    stream(
        lambda df, stream_config: track_daily_quality(
            df, validator, "happened", metrics_table, stream_config
        ),
        "id int, happened timestamp, _ingest_ts timestamp",
        [
            [
                (1, january_ts, utc_timestamp("2026-01-02 23:59:59")),
                (2, june_ts, june_ts),
            ],
            [(None, june_ts, june_ts), (3, None, june_ts)],
            [(4, january_ts, june_ts)],
        ],
        "quality",
    )
    assert collect_multiset(metrics_table.read()) == {
        (utc_timestamp("2026-01-01"), 2, 0, 1): 1,
        (june_ts, 2, 1, 0): 1,
    }
