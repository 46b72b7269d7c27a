"""Tests for table storage, checkpointing, staging and setup."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest

from feedgate import MetadataFolder, FolderStore, set_up
from feedgate.errors import SchemaConflictError
from feedgate.plans.isolation import JOB_FAILURES
from feedgate.session import run_concurrently
from feedgate.storage.ledger import SYSTEM_SCHEMAS
from feedgate.storage.scratch import checkpoint_with_metrics, get_scratch_dir, staging
from tests.support import collect_multiset, document


@pytest.fixture
def table(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "a store [1]")).table(
        "lake.intake.numbers"
    )


def test_missing_table_reads_as_empty_only_with_schema(spark, table):
    assert not table.exists()
    assert table.read(spark.range(1).schema).isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_supports_query_reading_same_table(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert set(collect_multiset(table.read())) == {0, 10, 11}
    assert set(collect_multiset(snapshot_df)) == {0, 1}


@pytest.mark.parametrize("operation", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, table, operation):
    table.append(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('made-up failure'), id) AS id"
    )
    with pytest.raises(JOB_FAILURES):
        getattr(table, operation)(failing_df, "second")
    assert collect_multiset(table.read()) == {0: 1, 1: 1}
    getattr(table, operation)(spark.range(5, 6), "second")
    assert collect_multiset(table.read())[5] == 1


def test_append_is_idempotent_by_write_id(spark, table):
    table.append(spark.range(1), "batch-11")
    table.append(spark.range(1, 2), "batch-1")
    assert collect_multiset(table.append(spark.range(7), "batch-1")) == {1: 1}
    assert collect_multiset(table.read()) == {0: 1, 1: 1}


def test_concurrent_appends_all_commit_and_compact_into_one_file(spark, table):
    run_concurrently(spark, [lambda: table.append(spark.range(3))] * 6)
    table.compact()
    assert collect_multiset(table.read()) == {0: 6, 1: 6, 2: 6}
    assert len(table.read().inputFiles()) == 1


def test_append_and_replace_leave_external_files_unchanged(spark, tmp_path):
    external_dir = tmp_path / "existing"
    spark.range(1).write.parquet(str(external_dir))
    original_files = set(external_dir.iterdir())
    table = FolderStore(
        spark, str(tmp_path / "store"), {"numbers": str(external_dir)}
    ).table("numbers")
    table.append(spark.range(1, 2).selectExpr("id", "'new' AS note"))
    assert collect_multiset(table.read()) == {(0, None): 1, (1, "new"): 1}
    with pytest.raises(SchemaConflictError):
        table.check_accepts(spark.range(1).selectExpr("'x' AS ID").schema)
    table.replace(spark.range(5, 6))
    assert collect_multiset(table.read()) == {5: 1}
    assert set(external_dir.iterdir()) == original_files


def test_append_does_not_read_existing_data_files(spark, table):
    (existing_file_uri,) = table.append(spark.range(0, 1, 1, 1)).inputFiles()
    # Corrupt the file so that any attempt to read it fails.
    Path(unquote(urlparse(existing_file_uri).path)).write_text("no Parquet")
    with pytest.raises(SchemaConflictError):
        table.check_accepts(spark.range(1).selectExpr("'x' AS id").schema)
    assert collect_multiset(
        table.append(spark.range(5, 6).selectExpr("id", "'new' AS note"))
    ) == {(5, "new"): 1}
    assert table.columns().names == ["id", "note"]


def test_store_prevents_path_traversal_via_table_name(spark, tmp_path):
    FolderStore(spark, str(tmp_path / "store")).table("../../out/side").append(
        spark.range(1)
    )
    assert [path.name for path in tmp_path.iterdir()] == ["store"]


def test_checkpoint_materializes_random_values_and_reports_metrics(spark):
    checkpoint = checkpoint_with_metrics(
        spark.range(10).selectExpr("uuid() AS id", "repeat('x', 1000) AS text")
    )
    assert collect_multiset(checkpoint.frame, "id") == collect_multiset(
        checkpoint.frame, "id"
    )
    assert checkpoint.rows == 10
    assert (
        checkpoint.select("id").size_in_bytes
        < 1_000
        < 10_000
        < checkpoint.size_in_bytes
    )


def test_staging_writes_to_scratch_dir_and_cleans_up_on_exit(spark):
    with staging(spark) as stage:
        path = Path(urlparse(stage(spark.range(1)).inputFiles()[0]).path)
        assert path.is_file() and path.is_relative_to(
            urlparse(get_scratch_dir(spark)).path
        )
    assert not path.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_set_up_creates_only_missing_contracts_and_tables(spark, site):
    metadata_dir = site.root / "metadata"
    metadata_dir.mkdir()
    existing_contract_json = json.dumps(document(dataset="customer"))
    (metadata_dir / "customer.json").write_text(existing_contract_json)
    first_result = set_up(site.store, str(metadata_dir))
    assert [Path(path).name for path in first_result.contracts] == [
        "account.json",
        "events.json",
    ]
    assert (metadata_dir / "customer.json").read_text() == existing_contract_json
    assert len(MetadataFolder.read(spark, str(metadata_dir)).contracts()) == 3
    assert {
        name: site.store.table(name).read().schema for name in first_result.tables
    } == SYSTEM_SCHEMAS
    original_mtimes = {path: path.stat().st_mtime_ns for path in site.root.rglob("*")}
    second_result = set_up(site.store, str(metadata_dir))
    assert (second_result.contracts, second_result.tables) == ([], [])
    assert {
        path: path.stat().st_mtime_ns for path in site.root.rglob("*")
    } == original_mtimes
