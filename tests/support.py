"""Test helpers for building small contracts, rows and deployments."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedgate import (
    CapturedLanding,
    Contract,
    FolderLanding,
    Layers,
    Ledger,
    FolderStore,
    ingest,
)
from feedgate.contracts.starters import Deployment
from feedgate.operators.frames import local_frame
from feedgate.plans.results import DatasetResult
from feedgate.sources.landing import BLOB_COLUMNS, ENTRY_COLUMNS, LINE_COLUMNS


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string and set its time zone to UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a Counter of row tuples, or of values for a single column. Lists become tuples."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    column_values = [
        [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return Counter(
        column_values[0]
        if len(column_values) == 1
        else zip(*column_values, strict=True)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def document(
    fields: str = "id:int! name:string", dataset: str = "feed", **settings: Any
) -> dict:
    """Build a contract's JSON dict. Fields use name:type, with a trailing ! for non-nullable."""
    field_specs = [field.split(":") for field in fields.split()]
    schema = [
        {
            "name": name,
            "type": type_spec.rstrip("!"),
            "nullable": not type_spec.endswith("!"),
        }
        for name, type_spec in field_specs
    ]
    return {
        **Deployment().place(dataset),
        "file_format": "delimited",
        "schema": schema,
        **settings,
    }


def contract(*args: str, **settings: Any) -> Contract:
    return Contract.from_dict(document(*args, **settings))


def make_captured_landing(
    spark: SparkSession, files: Mapping[str, str | bytes], dataset: str
) -> CapturedLanding:
    """Build landing tables from files, with lines in reverse order and gaps in line numbers."""
    folder = f"/landing/{dataset}/"
    entries, lines, blobs = [], [], []
    for name, content in files.items():
        data = content.encode() if isinstance(content, str) else content
        entries.append(
            (folder + name, folder, name, len(data), utc_timestamp("2026-06-01"), False)
        )
        blobs.append((folder + name, data))
        for line_index, line in enumerate(data.splitlines()):
            lines.append(
                (folder + name, 5 + 3 * line_index, line.decode(errors="replace"))
            )
    return CapturedLanding(
        local_frame(spark, entries, ENTRY_COLUMNS),
        local_frame(spark, reversed(lines), LINE_COLUMNS),
        local_frame(spark, blobs, BLOB_COLUMNS),
    )


class LocalDeployment:
    """A test deployment with on-disk landing folders and a store in a temporary directory."""

    def __init__(self, spark: SparkSession, root: Path):
        self.root = root
        self.landing = FolderLanding(spark, str(root))
        self.store = FolderStore(spark, str(root / "store"))
        self.ledger = Ledger(self.store)

    def land(self, files: Mapping[str, str | bytes], dataset: str = "feed") -> None:
        for name, content in files.items():
            path = self.root / "landing" / dataset / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)

    def ingest(self, feed: Contract, **options: bool) -> DatasetResult:
        (result,) = ingest([feed], self.landing, self.store, **options)
        return result

    def layers(self, feed: Contract) -> Layers:
        return Layers(feed, self.store)

    def logged(self, table: str, *columns: str) -> Counter:
        """Collect the file name and given columns from a system table into a Counter."""
        return collect_multiset(
            self.ledger.read(table), "substring_index(file_path, '/', -1)", *columns
        )
