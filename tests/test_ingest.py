"""End-to-end ingestion tests on real folders. All personal data and corrupt files are synthetic."""

import gzip
import json
from collections import Counter
from dataclasses import replace

import pytest
from pyspark import TaskContext

from feedgate import (
    ContractError,
    DatasetResult,
    FolderLanding,
    IngestionError,
    Layer,
    MetadataFolder,
    archive_leftovers,
    ingest,
    rebuild,
    run,
)
from feedgate.contracts.starters import get_starter_contract
from feedgate.monitoring.failures import find_inconsistencies
from feedgate.plans.batch import iter_pending_batches
from feedgate.storage.ledger import AUDIT_TABLE, ERROR_LOG_TABLE, REGISTRY_TABLE
from feedgate.storage.scratch import checkpoint_with_metrics, materialize_to_parquet
from tests.support import (
    collect_multiset,
    make_captured_landing,
    contract,
    document,
    get_executed_plan,
    session_settings,
)

WELL_FORMED_CSV = "id,name\n1,Ana\n,Bo\n"
MALFORMED_CSV = "id,name\n2,Cy\nthree,Di\n"
AUDIT_COUNT_COLUMNS = ("status", "record_count", "valid_count", "invalid_count")

STARTER_FILES = {
    "customer": [
        "customer_id,name,email,age,created_ts",
        "U1,Ana,ana@mail.example,30,2026-03-01 09:00:00",
        "U2,Bo,,41,2026-03-01 10:00:00",
        "U3,Cy,cy@mail.example,,",
        ",Di,di@mail.example,25,2026-03-02 09:00:00",
        "U5,,ed@mail.example,52,2026-03-02 10:00:00",
        "U6,Flo,flo@mail.example,forty,2026-03-02 11:00:00",
        "U7,Gil,gil@mail.example,19,yesterday",
    ],
    "account": [
        "K000000001A       10.2520260301",
        "K000000002I       -3.0020260302",
        "K000000003A            20260303",
        "          A        1.0020260304",
        "K000000005Q        1.0020260305",
        "K000000006A      twelve20260306",
        "K000000007I        1.0020260231",
        "K000000008         1.0020260308",
    ],
    "events": [
        '{"event_id": "e1", "event_type": "login", "event_ts": "2026-03-01T09:00:00Z"}',
        '{"event_id": "e2", "event_type": "login", "payload": "{\\"via\\": \\"app\\"}"}',
        '{"event_id": "e3", "event_type": "ping", "event_ts": null, "payload": null}',
        '{"event_id": null, "event_type": "ping"}',
        '{"event_id": "e5", "event_type": null}',
        '{"event_id": "e6", "event_type": "ping", "event_ts": "yesterday"}',
        '{"event_type": "ping"}',
    ],
}


def count_layer_rows(layers, committed=False):
    layer_dfs = (
        layers.committed()
        if committed
        else {layer: layers.stored(layer) for layer in Layer}
    )
    return [df.count() for df in layer_dfs.values()]


def list_file_names(folder):
    return {path.name for path in folder.iterdir()}


def collect_source_file_names(df):
    return set(collect_multiset(df, "substring_index(_source_file, '/', -1)"))


@pytest.mark.parametrize(
    ("dataset", "valid", "errors"),
    [
        ("customer", 5, ["customer_id:NOT_NULL", "name:NOT_NULL"]),
        ("account", 6, ["status:IN_SET", "status:IN_SET"]),
        (
            "events",
            4,
            ["event_id:NOT_NULL", "event_id:NOT_NULL", "event_type:NOT_NULL"],
        ),
    ],
)
def test_starter_feeds_quarantine_rule_violations_but_not_cast_failures(
    site, dataset, valid, errors
):
    feed = get_starter_contract(dataset)
    site.land({"delivery": "\n".join(STARTER_FILES[dataset])}, dataset)
    result = site.ingest(feed)
    total = valid + len(errors)
    assert result == DatasetResult(dataset, 1, 0, total, len(errors))
    assert count_layer_rows(site.layers(feed)) == [total, valid, len(errors)]
    assert collect_multiset(
        site.layers(feed).quarantine.read(), "concat_ws('|', _errors)"
    ) == Counter(errors)
    assert site.logged(AUDIT_TABLE, *AUDIT_COUNT_COLUMNS) == {
        ("delivery", "SUCCESS", total, valid, len(errors)): 1
    }


def test_file_lineage_is_consistent_across_layers_and_system_tables(site):
    site.land({"a": WELL_FORMED_CSV, "b": WELL_FORMED_CSV})
    site.ingest(contract())
    layers = site.layers(contract())
    lineage_columns = ("_source_file", "_ingest_ts", "_run_id")
    assert (
        layers.bronze.read().columns
        == layers.silver.read().columns
        == ["id", "name", *lineage_columns]
    )
    assert layers.quarantine.read().columns == [
        "id",
        "name",
        *lineage_columns,
        "_errors",
    ]
    bronze, silver, quarantine = (
        set(collect_multiset(layers.stored(layer), *lineage_columns)) for layer in Layer
    )
    assert bronze == silver == quarantine
    attempts = {(path, run_id) for path, _, run_id in bronze}
    assert len(bronze) == len({run_id for _, run_id in attempts}) == 2
    for table in (AUDIT_TABLE, REGISTRY_TABLE):
        assert (
            set(collect_multiset(site.ledger.read(table), "file_path", "run_id"))
            == attempts
        )


def test_each_file_is_loaded_once_and_noop_run_writes_nothing(site):
    site.land({"a": WELL_FORMED_CSV, "empty": "", "_hidden": WELL_FORMED_CSV})
    assert site.ingest(contract()).processed_files == 2
    site.land({"it's new": WELL_FORMED_CSV})
    assert site.ingest(contract()).processed_files == 1
    paths_before = set((site.root / "store").rglob("*"))
    assert site.ingest(contract()).processed_files == 0
    assert set((site.root / "store").rglob("*")) == paths_before
    assert site.logged(AUDIT_TABLE, "record_count") == Counter(
        [("a", 2), ("empty", 0), ("it's new", 2)]
    )


def test_dedup_keeps_latest_valid_row_per_key_within_each_file(site):
    dedup_config = {"dedup_keys": ["id"], "dedup_order_col": "day"}
    feed = contract("id:int name:string! day:int", header=False, ingestion=dedup_config)
    site.land({"a": "1,old,1\n1,new,3\n1,undated,\n1,,9", "b": "1,other,2"})
    site.ingest(feed)
    assert collect_multiset(site.layers(feed).silver.read(), "name") == Counter(
        ["new", "other"]
    )
    assert site.logged(AUDIT_TABLE, "valid_count") == {("a", 3): 1, ("b", 1): 1}


@pytest.mark.parametrize(
    ("mode", "bad_name", "bad_content"),
    [
        ("FAILFAST", "b", MALFORMED_CSV),
        ("PERMISSIVE", "b.gz", gzip.compress(WELL_FORMED_CSV.encode() * 99)[:40]),
    ],
    ids=["malformed record", "cut archive"],
)
class TestBadFile:
    def test_failure_is_isolated_and_file_is_retried(
        self, site, mode, bad_name, bad_content
    ):
        feed = contract(mode=mode)
        site.land({"a": WELL_FORMED_CSV, bad_name: bad_content, "c": WELL_FORMED_CSV})
        result = site.ingest(feed)
        assert (result.processed_files, result.failed_files) == (2, 1)
        expected_error = (
            "Mode FAILFAST met 1 malformed"
            if mode == "FAILFAST"
            else "The gzip archive is"
        )
        assert result.first_failure.startswith(
            f"/landing/feed/{bad_name}: {expected_error}"
        )
        assert [
            collect_source_file_names(site.layers(feed).stored(layer))
            for layer in Layer
        ] == [{"a", "c"}] * 3
        assert (
            site.logged(AUDIT_TABLE, *AUDIT_COUNT_COLUMNS)[bad_name, "FAILED", 0, 0, 0]
            == 1
        )
        assert site.logged(ERROR_LOG_TABLE, "error_type") == {
            (bad_name, "INGESTION_FAILURE"): 1
        }
        site.land(
            {
                bad_name: (
                    gzip.compress(WELL_FORMED_CSV.encode())
                    if mode == "PERMISSIVE"
                    else WELL_FORMED_CSV
                )
            }
        )
        assert site.ingest(feed).processed_files == 1
        assert count_layer_rows(site.layers(feed)) == [6, 3, 3]
        assert find_inconsistencies(
            *map(site.ledger.read, (REGISTRY_TABLE, AUDIT_TABLE, ERROR_LOG_TABLE))
        ).isEmpty()

    def test_stop_on_failure_aborts_run(self, spark, site, mode, bad_name, bad_content):
        feeds = [contract(mode=mode), contract(dataset="later")]
        site.land(
            {
                "a": WELL_FORMED_CSV,
                bad_name: bad_content,
                "c": WELL_FORMED_CSV,
                "d": WELL_FORMED_CSV,
            }
        )
        site.land({"z": WELL_FORMED_CSV}, "later")
        landing = FolderLanding(spark, str(site.root), files_per_batch=3)
        with pytest.raises(IngestionError, match=f"feed: /landing/feed/{bad_name}"):
            ingest(feeds, landing, site.store, stop_on_failure=True)
        assert site.logged(AUDIT_TABLE, "status") == {
            ("a", "SUCCESS"): 1,
            (bad_name, "FAILED"): 1,
        }
        assert collect_source_file_names(site.layers(feeds[0]).bronze.read()) == {"a"}


def test_uncommitted_rows_are_not_visible(site):
    site.land({"a": WELL_FORMED_CSV})
    layers = site.layers(contract())
    next(iter_pending_batches([layers], site.landing)).store()
    assert (count_layer_rows(layers), count_layer_rows(layers, committed=True)) == (
        [2, 1, 1],
        [0, 0, 0],
    )
    site.ingest(contract())
    assert (count_layer_rows(layers), count_layer_rows(layers, committed=True)) == (
        [4, 2, 2],
        [2, 1, 1],
    )


def test_concurrent_runs_do_not_duplicate_committed_rows(site):
    site.land({"a": WELL_FORMED_CSV})
    layers = site.layers(contract())
    concurrent_batches = [
        next(iter_pending_batches([layers], site.landing)) for _ in range(2)
    ]
    for batch in concurrent_batches:
        batch.commit(batch.store())
    assert site.logged(REGISTRY_TABLE, "status")["a", "PROCESSED"] == 2
    assert count_layer_rows(layers, committed=True) == [2, 1, 1]


@pytest.mark.parametrize("files_per_batch", [2, 10])
@pytest.mark.parametrize(
    ("write_mode", "in_bronze", "in_silver"),
    [("overwrite", "c", "abc"), ("ignore", "a", "abc"), ("error", "a", "a")],
)
def test_write_modes_match_sequential_file_ingestion(
    spark, site, files_per_batch, write_mode, in_bronze, in_silver
):
    feed = contract(ingestion={"write_mode": write_mode})
    site.land({"a": WELL_FORMED_CSV, "b": WELL_FORMED_CSV, "c": WELL_FORMED_CSV})
    (result,) = ingest(
        [feed], FolderLanding(spark, str(site.root), files_per_batch), site.store
    )
    assert collect_source_file_names(site.layers(feed).bronze.read()) == set(in_bronze)
    assert collect_source_file_names(site.layers(feed).silver.read()) == set(in_silver)
    assert (result.processed_files, result.failed_files) == (
        len(in_silver),
        3 - len(in_silver),
    )


def test_overwrite_with_empty_last_file_truncates_bronze(site):
    feed = contract(ingestion={"write_mode": "overwrite"})
    site.land({"a": WELL_FORMED_CSV, "b": ""})
    site.ingest(feed)
    assert count_layer_rows(site.layers(feed)) == [0, 1, 1]


def test_schema_evolution_allows_new_column_but_rejects_type_change(site):
    site.land({"a": "id,name\n1,Ana"})
    site.ingest(contract())
    site.land({"b": "id,name,tier\n2,Bo,gold"})
    evolved_contract = contract("id:int! name:string tier:string")
    site.ingest(evolved_contract)
    site.land({"c": "id,name\nx3,Cy"})
    assert (
        "stores id as int"
        in site.ingest(contract("id:string name:string")).first_failure
    )
    assert collect_multiset(
        site.layers(evolved_contract).bronze.read(), "id", "tier"
    ) == {(1, None): 1, (2, "gold"): 1}


@pytest.mark.parametrize(
    ("silver_mode", "first"), [("insert_new", "old"), ("upsert", "new")]
)
def test_silver_merge_is_idempotent(site, silver_mode, first):
    merge_config = {
        "dedup_keys": ["id"],
        "dedup_order_col": "day",
        "silver_mode": silver_mode,
    }
    feed = contract("id:int name:string day:int", header=False, ingestion=merge_config)
    site.land({"a": "1,old,1\n2,kept,5"})
    site.ingest(feed)
    site.land({"b": "1,new,2\n2,late,4\n3,added,1"})
    next(iter_pending_batches([site.layers(feed)], site.landing)).store()
    site.ingest(feed)
    silver_df = site.layers(feed).committed()[Layer.SILVER]
    assert collect_multiset(silver_df, "name") == Counter([first, "kept", "added"])


@pytest.mark.parametrize(
    "rule",
    [
        {"rule": "expr", "expression": "missing > 1"},
        {"rule": "expr", "expression": "day >"},
        {"col": "day", "rule": "range", "min": 5},
        {"col": "name", "rule": "regex", "pattern": "("},
    ],
)
def test_invalid_rule_aborts_run_before_any_write(site, rule):
    site.land({"a": WELL_FORMED_CSV})
    feeds = [
        contract(),
        contract("name:string day:date", "unsound", validations=[rule]),
    ]
    with pytest.raises(ContractError, match="unsound"):
        ingest(feeds, site.landing, site.store)
    assert not (site.root / "store").exists()


def test_archives_only_committed_files(site):
    site.land({"d'été [1].csv": WELL_FORMED_CSV, "empty": "", "bad": MALFORMED_CSV})
    site.land({"_hidden": "", "k=v/below": ""})
    site.ingest(contract(mode="FAILFAST", archive_path="/archive/feed//"), archive=True)
    run_ids = dict(list(site.logged(AUDIT_TABLE, "run_id")))
    archived = {
        path.name: path.read_text() for path in (site.root / "archive/feed").iterdir()
    }
    assert archived == {
        f"{name}.{run_ids[name]}": text
        for name, text in [("d'été [1].csv", WELL_FORMED_CSV), ("empty", "")]
    }
    assert list_file_names(site.root / "landing/feed") == {"bad", "_hidden", "k=v"}


def test_archive_failure_is_logged_and_file_is_not_reloaded(site):
    site.land({"a": WELL_FORMED_CSV})
    (site.root / "archive").write_text("a file where the archive folder should be")
    assert "Could not move" in site.ingest(contract(), archive=True).first_failure
    assert site.ingest(contract(), archive=True).processed_files == 0
    assert collect_multiset(site.ledger.read(REGISTRY_TABLE), "status") == Counter(
        ["DISCOVERED", "PROCESSED", "FAILED"]
    )
    assert site.logged(ERROR_LOG_TABLE) == {"a": 1}
    assert count_layer_rows(site.layers(contract()), committed=True) == [2, 1, 1]


def test_files_remain_in_landing_without_archive(spark, site):
    site.land({"a": WELL_FORMED_CSV})
    site.ingest(replace(contract(), archive_path=None), archive=True)
    assert (site.root / "landing/feed/a").exists()
    with pytest.raises(ValueError, match="archived"):
        ingest(
            [contract()],
            make_captured_landing(spark, {}, "feed"),
            site.store,
            archive=True,
        )


def test_run_mode_selects_datasets(spark, site):
    for dataset in ("first", "second"):
        (site.root / f"{dataset}.json").write_text(
            json.dumps(document(dataset=dataset))
        )
    metadata = MetadataFolder.read(spark, str(site.root))

    def run_datasets(**options):
        return [
            result.dataset
            for result in run(metadata, site.landing, site.store, **options)
        ]

    assert run_datasets(mode="ONE", dataset=" second ") == ["second"]
    assert (
        run_datasets(mode="ONE", dataset=" ")
        == run_datasets(dataset="second")
        == ["first", "second"]
    )
    with pytest.raises(ContractError, match="no contract for dataset 'Second'"):
        run_datasets(mode="ONE", dataset="Second")
    with pytest.raises(ValueError, match="mode must be"):
        run_datasets(mode="SOME")


def test_spark_job_count_does_not_grow_with_file_count(spark, site):
    def count_ingest_jobs(dataset, file_count):
        site.land({f"{i}.csv": WELL_FORMED_CSV for i in range(file_count)}, dataset)
        spark.sparkContext.setJobGroup(f"{site.root}-{dataset}", dataset)
        assert site.ingest(contract(dataset=dataset)).processed_files == file_count
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"{site.root}-{dataset}"
            )
        )

    count_ingest_jobs("first", 1)
    assert 0 < count_ingest_jobs("many", 400) <= count_ingest_jobs("few", 40)


def test_system_table_writes_are_batched_across_datasets(site):
    feeds = [contract(dataset=name) for name in ("first", "second", "third", "idle")]
    for feed in feeds[:3]:
        site.land({"a": WELL_FORMED_CSV}, feed.dataset)
    results = ingest(feeds, site.landing, site.store)
    assert [result.records for result in results] == [2, 2, 2, 0]
    write_counts = [
        len(list((site.root / "store" / t).rglob("_SUCCESS")))
        for t in (AUDIT_TABLE, REGISTRY_TABLE)
    ]
    assert write_counts == [1, 2]
    assert not site.layers(feeds[3]).bronze.exists()


def test_dataset_write_failure_does_not_block_other_datasets(spark, site):
    feeds = [contract(dataset="clashing"), contract()]
    site.layers(feeds[0]).silver.append(spark.range(1))
    for feed in feeds:
        site.land({"a": WELL_FORMED_CSV}, feed.dataset)
    ingest(feeds, site.landing, site.store)
    assert collect_multiset(
        site.ledger.read(AUDIT_TABLE), "dataset", "status", "record_count"
    ) == Counter([("clashing", "FAILED", 0), ("feed", "SUCCESS", 2)])
    assert not site.layers(feeds[0]).bronze.exists()


def test_batches_split_at_size_limit_and_commit_separately(spark, site):
    site.land(
        {"a": WELL_FORMED_CSV, "b": WELL_FORMED_CSV * 9, "c": WELL_FORMED_CSV}, "first"
    )
    site.land({"a": WELL_FORMED_CSV, "b": WELL_FORMED_CSV}, "second")
    dataset_layers = [
        site.layers(contract(dataset=name)) for name in ("first", "second")
    ]
    landing = FolderLanding(
        spark, str(site.root), bytes_per_batch=2 * len(WELL_FORMED_CSV)
    )
    audit_counts = []
    for batch in iter_pending_batches(dataset_layers, landing):
        batch.commit(batch.store())
        audit_counts.append(site.ledger.read(AUDIT_TABLE).count())
    assert audit_counts == [2, 4, 5]


def test_invalid_contracts_are_logged_while_other_datasets_load(spark, site):
    unknown_function_rules = [{"rule": "expr", "expression": "nope(id)"}]
    contract_texts = {
        "feed": json.dumps(document()),
        "typo": json.dumps(document(dataset="typo", file_format="fixd")),
        "idle": json.dumps(
            document(dataset="idle", validations=unknown_function_rules)
        ),
        "cut": '{"dataset": ',
    }
    for name, text in contract_texts.items():
        (site.root / f"{name}.json").write_text(text)
    metadata = MetadataFolder.read(spark, str(site.root))
    site.land({"a": WELL_FORMED_CSV})
    site.land({"b": WELL_FORMED_CSV, "_hidden": WELL_FORMED_CSV}, "typo")
    results = {
        result.dataset: result for result in run(metadata, site.landing, site.store)
    }
    assert results["feed"] == DatasetResult("feed", 1, 0, 2, 1)
    assert (
        "fixd" in results["typo"].first_failure
        and "nope" in results["idle"].first_failure
    )
    assert site.logged(AUDIT_TABLE, "status") == {
        ("a", "SUCCESS"): 1,
        ("b", "FAILED"): 1,
    }
    assert site.logged(ERROR_LOG_TABLE) == Counter(["b", "idle.json", "cut.json"])


def test_pending_path_range_is_pushed_down_to_scan(spark, site):
    base_landing = make_captured_landing(
        spark, {name: WELL_FORMED_CSV for name in "abc"}, "feed"
    )
    landing = replace(
        base_landing,
        line_table=materialize_to_parquet(
            base_landing.line_table, str(site.root / "lines")
        ),
    )
    files = checkpoint_with_metrics(
        base_landing.listing.where("file_name > 'a'").selectExpr(
            "*", "file_name AS run_id"
        )
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(landing.records(contract(header=False), files))
    assert "GreaterThanOrEqual(file_path,/landing/feed/b)" in plan


def test_archive_leftovers_moves_loaded_files_but_skips_newer_deliveries(site):
    site.land({"loaded": WELL_FORMED_CSV, "replaced": WELL_FORMED_CSV})
    site.ingest(contract())
    site.land({"replaced": MALFORMED_CSV, "pending": WELL_FORMED_CSV})
    assert archive_leftovers([contract()], site.landing, site.store) == []
    assert list_file_names(site.root / "landing/feed") == {"replaced", "pending"}
    assert [
        name.split(".")[0] for name in list_file_names(site.root / "archive/feed")
    ] == ["loaded"]


def test_task_retries_do_not_affect_counts(spark, site, either_join):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    def make_flaky(df):
        return df.coalesce(2).mapInArrow(fail_first_attempt, df.schema)

    base_landing = make_captured_landing(
        spark, {name: WELL_FORMED_CSV for name in "abc"}, "feed"
    )
    landing = replace(
        base_landing,
        listing=make_flaky(base_landing.listing),
        line_table=make_flaky(base_landing.line_table),
    )
    assert ingest([contract()], landing, site.store) == [
        DatasetResult("feed", 3, 0, 6, 3)
    ]
    assert count_layer_rows(site.layers(contract())) == [6, 3, 3]
    assert count_layer_rows(site.layers(contract()), committed=True) == [6, 3, 3]


def test_history_mode_handles_late_arriving_files_after_rebuild(site):
    def make_contract(silver_mode):
        ingestion_config = {
            "dedup_keys": ["id"],
            "dedup_order_col": "day",
            "silver_mode": silver_mode,
        }
        return contract(
            "id:int tier:string day:date", header=False, ingestion=ingestion_config
        )

    site.land({"a": "1,gold,2026-01-01", "b": "1,gold,2026-01-09"})
    site.ingest(make_contract("append"))
    site.land({"late": "1,tin,2026-01-05"})
    layers = site.layers(make_contract("history"))
    assert "rebuild it first" in site.ingest(layers.contract).first_failure
    rebuild(layers)
    site.ingest(layers.contract)
    history_df = layers.committed()[Layer.SILVER]
    assert collect_multiset(
        history_df, "version_no", "tier", "day(effective_to)"
    ) == Counter([(1, "gold", 5), (2, "tin", 9), (3, "gold", None)])
