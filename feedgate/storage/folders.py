"""Tables stored as plain Parquet folders, for clusters without a catalog or a table format.

The table `lake.intake.orders` is stored in `<root>/lake/intake/orders/v<version>/<write>/`. Each
write goes to its own staging folder, which is renamed into place once it is complete. An append
adds a folder to the latest version; a replace creates the next version. No files are overwritten
or deleted, so a failed job leaves the table unchanged.

Each version records the schemas of its writes in `_columns`, so appends never have to scan
existing data. A table that is merged by key is hash-partitioned into buckets under `_merges`. A
merge rewrites the affected buckets, and reads use the latest folder of each bucket.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from feedgate.functions.names import column
from feedgate.operators.frames import union_all
from feedgate.storage.files import FileSystemClient, escape_glob
from feedgate.storage.tables import Store, Table

DEFAULT_MERGE_BUCKETS = 16

_WRITE_PREFIX = "write-"


class FolderStore(Store):
    """A store of Parquet tables under one root folder.

    `adopted_paths` maps table names to existing external Parquet data, which becomes the table's
    initial contents without being copied or modified. A higher `merge_buckets` helps when merged
    tables are large relative to their batches; the value can be changed at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        adopted_paths: Mapping[str, str] | None = None,
        merge_buckets: int = DEFAULT_MERGE_BUCKETS,
    ):
        self.spark = spark
        self.files = FileSystemClient(spark)
        self.root = root.rstrip("/")
        self.merge_buckets = merge_buckets
        self._adopted = dict(adopted_paths or {})

    def table(self, name: str) -> FolderTable:
        folder = "/".join(
            [self.root, *(quote(part, safe="") for part in name.split("."))]
        )
        return FolderTable(self, name, folder, self._adopted.get(name))


class FolderTable(Table):
    """A versioned Parquet table. Appends may be concurrent; replace and merge need a single writer.

    Reads return a snapshot that is unaffected by later writes.
    """

    keeps_writes_apart = True

    def __init__(
        self, store: FolderStore, name: str, folder: str, adopted_path: str | None
    ):
        super().__init__(store.spark, name)
        self._files = store.files
        self._merge_buckets = store.merge_buckets
        self._folder = folder
        self._adopted = adopted_path

    def exists(self) -> bool:
        return self._adopted is not None or bool(self._versions())

    def append(self, df: DataFrame, write_id: str | None = None) -> DataFrame:
        return self._write(df, write_id, starts_version=False)

    def replace(self, df: DataFrame, write_id: str | None = None) -> DataFrame:
        return self._write(df, write_id, starts_version=True)

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        write_id: str | None = None,
    ) -> None:
        version = self._newest()
        name = _build_write_name(write_id)
        path = self._place(version)
        if self._files.exists(f"{path}/{name}") or self._files.glob(
            path, f"_merges/*.{name}"
        ):
            return
        bucket_col = f"bucket_{_compute_digest([keys_df.dtypes, self._merge_buckets])}"
        bucket_expr = pmod(
            xxhash64(*map(column, keys_df.columns)), lit(self._merge_buckets)
        )
        buckets = self._buckets(version)
        affected_paths = None
        if (
            buckets
            and all(key.startswith(bucket_col) for key in buckets)
            and not self._has_writes(version)
        ):
            bucket_ids = keys_df.select(bucket_expr).distinct().collect()
            affected_paths = [
                buckets[key]
                for (n,) in bucket_ids
                if (key := f"{bucket_col}={n}") in buckets
            ]
        if affected_paths is not None and len(affected_paths) < len(buckets):
            df = transform(self._scan(affected_paths, self.columns()))
        else:
            df = transform(self._everything())
            version = version + 1
        writer = (
            df.withColumn(bucket_col, bucket_expr)
            .hint("rebalance", bucket_col)
            .write.partitionBy(bucket_col)
        )
        merge_index = len(self._files.glob(self._place(version), "_merges/*"))
        self._publish(writer, df.schema, version, f"_merges/{merge_index:010d}.{name}")

    def columns(self) -> StructType:
        version = self._newest()
        paths = self._files.glob(self._place(version), "_columns/*.json")
        schemas = [
            StructType.fromJson(json.loads(self._files.read_text(path)))
            for path in paths
        ]
        if self._adopted and version == 0:
            reader = self._spark.read.option("mergeSchema", True)
            schemas.insert(0, reader.parquet(escape_glob(self._adopted)).schema)
        fields = {}
        for field in (field for schema in schemas for field in schema):
            fields.setdefault(field.name.lower(), field)
        return StructType(list(fields.values()))

    def superseded_folders(self) -> list[str]:
        """List superseded version and bucket folders, safe to delete once no job reads them."""
        buckets = self._files.glob(self._place(self._newest()), "_merges/*/bucket_*")
        current = set(self._buckets(self._newest()).values())
        return self._versions()[:-1] + [
            folder for folder in buckets if folder not in current
        ]

    def _read(self, schema: StructType | None) -> DataFrame | None:
        if not self.exists():
            return None
        version = self._newest()
        schema = schema or self.columns()
        dfs = []
        if self._adopted and version == 0:
            dfs.append(
                self._spark.read.schema(schema).parquet(escape_glob(self._adopted))
            )
        if self._files.exists(self._place(version)):
            folders = [self._place(version), *self._buckets(version).values()]
            dfs.append(self._scan(folders, schema))
        return union_all(dfs)

    def _versions(self) -> list[str]:
        return self._files.glob(self._folder, "v" + "[0-9]" * 10)

    def _newest(self) -> int:
        return max(
            (int(folder.rpartition("/v")[2]) for folder in self._versions()), default=0
        )

    def _place(self, version: int) -> str:
        return f"{self._folder}/v{version:010d}"

    def _has_writes(self, version: int) -> bool:
        return bool(self._files.glob(self._place(version), f"{_WRITE_PREFIX}*"))

    def _buckets(self, version: int) -> dict[str, str]:
        """Return the latest folder for each bucket."""
        folders = self._files.glob(self._place(version), "_merges/*/bucket_*")
        return {folder.rpartition("/")[2]: folder for folder in folders}

    def _write(
        self, df: DataFrame, write_id: str | None, starts_version: bool
    ) -> DataFrame:
        version = self._newest()
        name = _build_write_name(write_id)
        if write_id is None or not self._files.exists(f"{self._place(version)}/{name}"):
            version += starts_version
            self._publish(df.write, df.schema, version, name)
        return self._scan([f"{self._place(version)}/{name}"], df.schema)

    def _publish(
        self, writer: DataFrameWriter, schema: StructType, version: int, name: str
    ) -> None:
        """Write to a staging folder, then commit the write or new version with a single rename."""
        version_dir = self._place(version)
        staging_dir = f"{self._folder}/_unfinished/{uuid.uuid4().hex}"
        if version and not self._files.exists(version_dir):
            writer.parquet(f"{staging_dir}/{name}")
            self._note_columns(staging_dir, schema)
            self._files.rename(staging_dir, version_dir)
        else:
            writer.parquet(staging_dir)
            self._note_columns(version_dir, schema)
            self._files.rename(staging_dir, f"{version_dir}/{name}")

    def _note_columns(self, version_dir: str, schema: StructType) -> None:
        schema_json = schema.toNullable().json()
        if not self._files.glob(
            version_dir, f"_columns/*-{_compute_digest(schema_json)}.json"
        ):
            self._files.create_text(
                f"{version_dir}/_columns/{time.time_ns()}-{_compute_digest(schema_json)}.json",
                schema_json,
            )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(escape_glob, folders))


def _build_write_name(write_id: str | None) -> str:
    return _WRITE_PREFIX + quote(write_id or uuid.uuid4().hex, safe="")


def _compute_digest(value: object) -> str:
    return hashlib.sha256(json.dumps(value).encode()).hexdigest()[:16]
