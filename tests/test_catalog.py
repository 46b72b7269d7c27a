"""Tests for storing tables in the Spark catalog. All records are synthetic."""

import uuid
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from feedgate import CatalogStore, Layer, Layers, ingest, replay_quarantine, set_up
from feedgate.contracts.starters import Deployment
from feedgate.errors import SchemaConflictError, WriteRefused
from feedgate.plans.isolation import JOB_FAILURES
from feedgate.session import run_concurrently
from feedgate.storage.ledger import SYSTEM_SCHEMAS
from tests.support import collect_multiset, contract


@pytest.fixture
def schema():
    return f"intake_{uuid.uuid4().hex}"


@pytest.fixture
def store(spark, schema):
    return CatalogStore(spark, f"spark_catalog.{schema}")


def make_catalog_contract(schema, fields, **settings):
    target = Deployment(catalog="spark_catalog", schema=schema).place("feed")["target"]
    return contract(fields, header=False, target=target, **settings)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_ingested_rows_are_queryable_by_contract_table_names(
    spark, site, schema, table_format
):
    store = CatalogStore(spark, schema, table_format)
    site.land({"a": "1,Ana\n,Bo"})
    ingest([make_catalog_contract(schema, "id:int! name:string")], site.landing, store)
    site.land({"b": "3,Cy,gold"})
    ingest(
        [make_catalog_contract(schema, "id:int! name:string tier:string")],
        site.landing,
        store,
    )
    assert collect_multiset(
        spark.sql(f"SELECT id, tier FROM {schema}.feed_silver")
    ) == Counter([(1, None), (3, "gold")])
    assert collect_multiset(
        spark.sql(f"SELECT _errors[0] FROM {schema}.feed_quarantine")
    ) == {"id:NOT_NULL": 1}
    audit_df = spark.table(f"{schema}.ingestion_audit")
    assert collect_multiset(audit_df, "record_count", "invalid_count") == Counter(
        [(2, 1), (1, 0)]
    )
    assert all(path.endswith(table_format) for path in audit_df.inputFiles())


def test_upserts_and_replays_rewrite_catalog_tables(site, schema, store):
    upsert_config = {
        "dedup_keys": ["id"],
        "dedup_order_col": "day",
        "silver_mode": "upsert",
    }
    strict_contract = make_catalog_contract(
        schema, "id:int name:string! day:int", ingestion=upsert_config
    )
    for name, records in {
        "a": "1,old,1\n2,kept,5",
        "b": "1,new,2\n2,late,4\n3,,1",
    }.items():
        site.land({name: records})
        ingest([strict_contract], site.landing, store)
    relaxed_layers = Layers(
        make_catalog_contract(
            schema, "id:int name:string day:int", ingestion=upsert_config
        ),
        store,
    )
    replay_quarantine(relaxed_layers)
    views = relaxed_layers.committed()
    assert collect_multiset(views[Layer.SILVER], "name") == Counter(
        ["new", "kept", None]
    )
    assert (views[Layer.BRONZE].count(), views[Layer.QUARANTINE].count()) == (5, 0)


def test_reuses_externally_created_tables(spark, site, schema, store):
    spark.sql(f"CREATE SCHEMA {schema}")
    columns = SYSTEM_SCHEMAS["ingestion_file_registry"].toDDL()
    spark.sql(
        f"CREATE TABLE {schema}.ingestion_file_registry ({columns}) USING parquet"
    )
    spark.sql(
        f"INSERT INTO {schema}.ingestion_file_registry (dataset, file_path, status)"
        " VALUES ('feed', '/landing/feed/old', 'PROCESSED')"
    )
    created_tables = set_up(store, str(site.root / "metadata")).tables
    assert created_tables == ["ingestion_audit", "ingestion_errors"]
    site.land({"old": "1", "new": "2"})
    ingest([make_catalog_contract(schema, "id:int")], site.landing, store)
    assert collect_multiset(spark.table(f"{schema}.feed_bronze"), "id") == {2: 1}


def test_replace_is_atomic_and_preserves_old_files(spark, store):
    table = store.table("numbers")
    table.append(spark.range(2))
    old_files = [Path(unquote(urlparse(uri).path)) for uri in table.read().inputFiles()]
    with pytest.raises(JOB_FAILURES):
        table.replace(
            table.read().selectExpr("if(id = 1, raise_error('made up'), id) AS id")
        )
    with pytest.raises(SchemaConflictError):
        table.replace(table.read().selectExpr("string(id) AS id"))
    for _ in range(2):
        table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert collect_multiset(table.read()) == Counter([0, 20, 21])
    assert old_files and all(path.exists() for path in old_files)


def test_partitioned_file_table_allows_append_but_rejects_replace(spark, schema, store):
    spark.sql(f"CREATE SCHEMA {schema}")
    spark.sql(
        f"CREATE TABLE {schema}.days (day int, id bigint) USING parquet PARTITIONED BY (day)"
    )
    table = store.table("days")
    table.append(spark.range(1).selectExpr("7 AS day", "id"))
    with pytest.raises(WriteRefused, match="partitions"):
        table.compact()
    assert collect_multiset(table.read(), "day", "id") == {(7, 0): 1}


def test_concurrent_appends_preserve_all_rows(spark, store):
    run_concurrently(spark, [lambda: store.table("numbers").append(spark.range(2))] * 4)
    assert collect_multiset(store.table("numbers").read()) == {0: 4, 1: 4}


def test_rejects_write_that_requires_idempotency(spark, store):
    with pytest.raises(WriteRefused, match="repeated write"):
        store.table("numbers").append(spark.range(1), "batch-1")
    assert not store.table("numbers").exists()


def test_unknown_catalog_fails_fast_unless_mapped(spark, site, store, schema):
    site.land({"a": "id,name\n1,Ana"})
    with pytest.raises(WriteRefused, match="no catalog lake"):
        ingest([contract()], site.landing, store)
    assert not spark.catalog.databaseExists(schema)
    mapped_store = CatalogStore(spark, schema, targets={"lake.intake": schema})
    ingest([contract()], site.landing, mapped_store)
    assert collect_multiset(spark.table(f"{schema}.feed_silver"), "name") == {"Ana": 1}
