"""Tests for failure isolation of unreadable files. Corruption and failures are simulated."""

import gzip
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import assert_true, col, isnull

from feedgate import FolderLanding, Layer, Outage, ingest
from feedgate.sources import file_tasks
from feedgate.storage.ledger import AUDIT_TABLE, ERROR_LOG_TABLE
from tests.support import collect_multiset, contract

CSV_BYTES = b"id,name\n1,Ana\n2,Bo\n"
COMPLETE_GZIP = gzip.compress(CSV_BYTES)
READABLE_GZIP_CASES = {
    "whole": COMPLETE_GZIP,
    "split in mid-line": gzip.compress(CSV_BYTES[:11]) + gzip.compress(CSV_BYTES[11:]),
    "no text": gzip.compress(b""),
    "no bytes": b"",
}
UNREADABLE_GZIP_CASES = {
    "cut in the header": COMPLETE_GZIP[:5],
    "cut in the data": COMPLETE_GZIP[:20],
    "cut in the trailer": COMPLETE_GZIP[:-3],
    "cut in a later member": COMPLETE_GZIP + COMPLETE_GZIP[:1],
    "wrong checksum": COMPLETE_GZIP[:-8] + bytes(4) + COMPLETE_GZIP[-4:],
    "text after the end": COMPLETE_GZIP + b"more",
    "plain text": CSV_BYTES,
}


def inspect_file(path):
    batch = pa.record_batch({"run_id": ["r"], "location": [f"file:{path}"]})
    return next(file_tasks.inspect_files([batch])).to_pylist()[0]


@pytest.mark.parametrize("name", READABLE_GZIP_CASES | UNREADABLE_GZIP_CASES)
def test_gzip_file_requires_complete_valid_members(tmp_path, name):
    (tmp_path / "a.gz").write_bytes((READABLE_GZIP_CASES | UNREADABLE_GZIP_CASES)[name])
    assert (inspect_file(tmp_path / "a.gz")["damage"] is None) == (
        name in READABLE_GZIP_CASES
    )


def test_missing_file_is_reported_but_missing_folder_raises(tmp_path):
    assert "cannot be opened" in inspect_file(tmp_path / "gone")["damage"]
    with pytest.raises(FileNotFoundError):
        inspect_file(tmp_path / "unmounted/a")


def test_valid_files_load_and_job_count_does_not_grow_with_corrupt_files(spark, site):
    def count_ingest_jobs(dataset, corrupt_count):
        site.land(
            {
                f"{n}.gz": COMPLETE_GZIP[:20] if n < corrupt_count else COMPLETE_GZIP
                for n in range(corrupt_count + 50)
            },
            dataset,
        )
        spark.sparkContext.setJobGroup(f"{site.root}-{dataset}", dataset)
        result = site.ingest(contract(dataset=dataset))
        assert (result.processed_files, result.failed_files, result.records) == (
            50,
            corrupt_count,
            100,
        )
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"{site.root}-{dataset}"
            )
        )

    count_ingest_jobs("first", 1)
    assert 0 < count_ingest_jobs("many", 950) <= count_ingest_jobs("few", 10)


def test_outage_does_not_mark_files_failed_or_block_other_datasets(spark, site):
    class FailingLanding(FolderLanding):
        def records(self, feed, *args):
            is_reachable = col("_source_file").contains("/feed/")
            return super().records(feed, *args).where(isnull(assert_true(is_reachable)))

    feeds = [contract(dataset="unreachable"), contract()]
    for feed in feeds:
        site.land({"a": CSV_BYTES}, feed.dataset)
    with pytest.raises(Outage, match="unreachable"):
        ingest(feeds, FailingLanding(spark, str(site.root)), site.store)
    assert collect_multiset(site.ledger.read(AUDIT_TABLE), "dataset", "status") == {
        ("feed", "SUCCESS"): 1
    }
    assert site.ingest(feeds[0]).processed_files == 1


@pytest.mark.parametrize("mode", ["PERMISSIVE", "DROPMALFORMED", "FAILFAST"])
def test_file_fails_when_header_matches_no_declared_field(site, mode):
    feed = contract("id:int name:string", bind_by_name=True, mode=mode)
    site.land(
        {
            "swapped": "name,id\nAna,1",
            "semicolons": "id;name\n2;Bo",
            "headerless": "3,Cy",
        }
    )
    site.ingest(feed)
    assert collect_multiset(site.layers(feed).stored(Layer.BRONZE), "id", "name") == {
        (1, "Ana"): 1
    }
    assert site.logged(ERROR_LOG_TABLE, "error_message") == Counter(
        [
            ("semicolons", "The header names no declared field: id;name"),
            ("headerless", "The header names no declared field: 3,Cy"),
        ]
    )
