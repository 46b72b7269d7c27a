"""Tests for file redeliveries and reloads, and the rows visible to readers. Data is synthetic."""

import gzip
import os
import time
from collections import Counter

import pyarrow as pa
import pytest
from pyarrow import fs

from feedgate import Layer, WriteRefused, purge_abandoned, reload_from_archive
from feedgate.plans.batch import iter_pending_batches
from feedgate.sources import file_tasks
from tests.support import collect_multiset, contract


def collect_committed_names(layers, layer=Layer.SILVER):
    return collect_multiset(layers.committed()[layer], "name")


@pytest.mark.parametrize(
    ("mode", "names"),
    [("ignore", ["Ana"]), ("add", ["Ana", "Flo"]), ("replace", ["Flo"])],
)
def test_redelivery_is_applied_once_and_mtime_only_change_is_ignored(site, mode, names):
    layers = site.layers(contract(ingestion={"redeliveries": mode}))
    site.land({"daily": "id,name\n1,Ana\n"})
    site.ingest(layers.contract)
    site.land({"daily": "id,name\n6,Flo\n"})
    concurrent_batches = [
        batch
        for _ in range(2)
        for batch in iter_pending_batches([layers], site.landing)
    ]
    for batch in concurrent_batches:
        batch.commit(batch.store())
    os.utime(site.root / "landing/feed/daily", (time.time() + 60,) * 2)
    assert site.ingest(layers.contract).processed_files == 0
    assert collect_committed_names(layers) == Counter(names)


def test_uncommitted_overwrite_leaves_previous_snapshot_visible(site):
    layers = site.layers(contract(ingestion={"write_mode": "overwrite"}))
    site.land({"a": "id,name\n1,Ana"})
    site.ingest(layers.contract)
    site.land({"b": "id,name\n2,Bo"})
    next(iter_pending_batches([layers], site.landing)).store()
    assert collect_committed_names(layers, Layer.BRONZE) == {"Ana": 1}
    site.ingest(layers.contract)
    assert (
        collect_committed_names(layers, Layer.BRONZE)
        == collect_multiset(layers.bronze.read(), "name")
        == {"Bo": 1}
    )


def test_reload_recovers_dropped_records_and_replaces_previous_rows(site):
    site.land({"a.gz": gzip.compress(b"id,name\n1,Ana\nx,Bo\n")})
    site.ingest(contract(mode="DROPMALFORMED"), archive=True)
    archived = {
        path: path.read_bytes() for path in (site.root / "archive/feed").iterdir()
    }
    layers = site.layers(contract(strict_cells=True))
    for _ in range(2):
        assert reload_from_archive(layers, site.landing).records == 2
    assert (
        collect_committed_names(layers),
        collect_committed_names(layers, Layer.QUARANTINE),
    ) == ({"Ana": 1}, {"Bo": 1})
    assert {
        path: path.read_bytes() for path in (site.root / "archive/feed").iterdir()
    } == archived
    purge_abandoned(layers)
    assert collect_multiset(layers.bronze.read(), "_source_file") == {
        "/landing/feed/a.gz": 2
    }


def test_reload_is_rejected_when_it_would_hide_earlier_deliveries(site):
    with pytest.raises(WriteRefused, match="a reload needs"):
        reload_from_archive(
            site.layers(contract(ingestion={"redeliveries": "add"})), site.landing
        )


def test_archives_across_file_systems(tmp_path, monkeypatch):
    remote_fs, _ = fs.FileSystem.from_uri("mock:///")
    original_resolve = file_tasks.FileSystemCache.resolve

    def mock_resolve(fs_cache, location):
        return (
            (remote_fs, "archive/a.gz.r1")
            if location == "far"
            else original_resolve(fs_cache, location)
        )

    monkeypatch.setattr(file_tasks.FileSystemCache, "resolve", mock_resolve)
    (tmp_path / "a.gz").write_bytes(b"bytes")
    source = f"file:{tmp_path}/a.gz"
    move_batch = pa.record_batch(
        {"source": [source], "target": ["far"], "file_size": [5]}
    )
    assert [
        batch["failure"].null_count
        for batch in file_tasks.move_files([move_batch, move_batch])
    ] == [1, 1]
    assert (
        remote_fs.open_input_stream("archive/a.gz.r1", compression=None).read()
        == b"bytes"
    )
    assert [path.name for path in tmp_path.iterdir()] == [file_tasks.COPIED_FOLDER]
