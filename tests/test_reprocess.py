"""Tests for rebuilding from Bronze and replaying Quarantine after a contract change."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from feedgate import Layer, purge_abandoned, rebuild, replay_quarantine
from feedgate.errors import WriteRefused
from feedgate.monitoring.impact import compare_validation_results
from feedgate.plans.batch import iter_pending_batches
from feedgate.storage.folders import FolderTable
from tests.support import collect_multiset, contract


def make_max_age_contract(max_age, **settings):
    rules = [{"col": "age", "rule": "range", "max": max_age}]
    return contract("id:int! age:int", header=False, validations=rules, **settings)


@pytest.fixture
def loaded(site):
    site.land({"a": "1,30\n2,125\n2,125\n3,200\n,125"})
    site.ingest(make_max_age_contract(120))
    return site


def test_rebuild_validates_committed_bronze_against_current_contract(loaded):
    loaded.land({"uncommitted": "9,9"})
    layers = loaded.layers(
        make_max_age_contract(
            130, ingestion={"dedup_keys": ["id"], "dedup_order_col": "age"}
        )
    )
    next(iter_pending_batches([layers], loaded.landing)).store()
    bronze_rows = collect_multiset(layers.bronze.read())
    for _ in range(2):
        rebuild(layers)
        assert collect_multiset(layers.silver.read(), "id") == {1: 1, 2: 1}
        assert collect_multiset(layers.quarantine.read(), "_errors") == {
            ("age:RANGE",): 1,
            ("id:NOT_NULL",): 1,
        }
    assert collect_multiset(layers.bronze.read()) == bronze_rows
    assert collect_multiset(layers.silver.read()) <= bronze_rows


def test_rebuild_rejects_bronze_table_in_overwrite_mode(loaded):
    with pytest.raises(WriteRefused, match="lacks loaded rows"):
        rebuild(
            loaded.layers(
                make_max_age_contract(130, ingestion={"write_mode": "overwrite"})
            )
        )


def test_replay_preserves_lineage_and_is_idempotent(loaded, either_join):
    layers = loaded.layers(make_max_age_contract(130))
    for _ in range(2):
        replay_quarantine(layers)
        assert collect_multiset(layers.committed()[Layer.SILVER], "id") == {1: 1, 2: 2}
        assert collect_multiset(layers.quarantine.read(), "id", "_errors") == Counter(
            [(3, ("age:RANGE",)), (None, ("id:NOT_NULL",))]
        )


def test_retrying_interrupted_replay_does_not_duplicate_rows(loaded, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    layers = loaded.layers(make_max_age_contract(130))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderTable, "replace", raise_interrupted)
        replay_quarantine(layers)
    replay_quarantine(loaded.layers(make_max_age_contract(300)))
    assert collect_multiset(layers.silver.read(), "id") == {1: 1, 2: 2, 3: 1}
    assert collect_multiset(layers.quarantine.read(), "id") == {None: 1}


def test_purge_removes_abandoned_rows_and_keeps_unregistered_rows(loaded):
    layers = loaded.layers(make_max_age_contract(120))
    layers.silver.append(
        layers.silver.read().withColumn("_run_id", lit("before the registry"))
    )
    rows_before = [collect_multiset(layers.stored(layer)) for layer in Layer]
    loaded.land({"uncommitted": "9,9\n,9"})
    next(iter_pending_batches([layers], loaded.landing)).store()
    purge_abandoned(layers)
    assert [collect_multiset(layers.stored(layer)) for layer in Layer] == rows_before
    bronze_files = layers.bronze.read().inputFiles()
    purge_abandoned(layers)
    assert layers.bronze.read().inputFiles() == bronze_files


def test_contract_impact_preview_matches_rebuild(loaded):
    rules = [
        {"col": "age", "rule": "range", "max": 130},
        {"col": "id", "rule": "range", "min": 2},
    ]
    draft_contract = contract(
        "id:int! age:int tier:string", header=False, validations=rules
    )
    changes_df = compare_validation_results(
        loaded.layers(draft_contract).bronze.read(),
        make_max_age_contract(120),
        draft_contract,
    )
    assert collect_multiset(changes_df) == {
        ("QUARANTINED", (), ("id:RANGE",), 1, 1): 1,
        ("RELEASED", ("age:RANGE",), (), 2, 1): 1,
        ("OTHER_REASONS", ("age:RANGE", "id:NOT_NULL"), ("id:NOT_NULL",), 1, 1): 1,
    }
    rebuild(loaded.layers(draft_contract))
    assert collect_multiset(loaded.layers(draft_contract).silver.read(), "id") == {2: 2}
