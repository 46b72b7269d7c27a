"""Store data in Spark catalog tables, queryable by the names declared in contracts."""

from __future__ import annotations

import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from feedgate.errors import WriteRefused
from feedgate.functions.names import quoted, to_sql_literal
from feedgate.operators.frames import conform_to_schema
from feedgate.storage.tables import Store, Table

# Plain file formats with no transaction log, which Spark cannot overwrite safely.
FILE_FORMATS = ("parquet", "orc")

_SESSION_CATALOG = "spark_catalog"
_VERSION_SUFFIX = re.compile(r"\.v[0-9a-f]{32}\Z")


class CatalogStore(Store):
    """Store for catalog tables in one format: Parquet, ORC or a table format on the cluster.

    Unqualified names, such as those of system tables, resolve to `namespace`. `targets` maps a
    contract's catalog and schema, such as `lake.intake`, to the ones to use instead.
    Existing tables are reused. Unless the format is transactional, only one run may write
    at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        table_format: str = "parquet",
        targets: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._schemas = {"": namespace, **(targets or {})}
        self._format = table_format.lower()
        self._locks: dict[str, threading.Lock] = defaultdict(threading.Lock)

    def table(self, name: str) -> CatalogTable:
        schema, _, table = name.rpartition(".")
        qualified_name = f"{self._schemas.get(schema, schema)}.{table}"
        return CatalogTable(
            self.spark,
            qualified_name,
            self._format,
            self._locks[qualified_name.lower()],
        )

    def check_names(self, names: Iterable[str]) -> None:
        for name in (self.table(name).name for name in names):
            catalog, *rest = name.split(".")
            is_built_in = len(rest) < 2 or catalog.lower() == _SESSION_CATALOG
            if not (
                is_built_in or self.spark.conf.get(f"spark.sql.catalog.{catalog}", None)
            ):
                raise WriteRefused(f"{name}: the session has no catalog {catalog}")


class CatalogTable(Table):
    """Catalog table that uses a lock to serialize writes from the datasets sharing it."""

    keeps_writes_apart = False

    def __init__(
        self, spark: SparkSession, name: str, table_format: str, lock: threading.Lock
    ):
        super().__init__(spark, name)
        *schema, table = map(quoted, name.split("."))
        self._schema = ".".join(schema)
        self._identifier = f"{self._schema}.{table}"
        self._format = table_format
        self._lock = lock

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self._identifier)

    def append(self, df: DataFrame, write_id: str | None = None) -> DataFrame:
        self._refuse(write_id)
        with self._lock:
            self._fitted(df).write.insertInto(self._identifier)
        return df

    def replace(self, df: DataFrame, write_id: str | None = None) -> DataFrame:
        self._refuse(write_id)
        with self._lock:
            conformed_df = self._fitted(df)
            details = self._details()
            if details.get("Provider", "").lower() in FILE_FORMATS:
                self._move_to_new_files(conformed_df, details)
            else:
                conformed_df.writeTo(self._identifier).overwrite(lit(True))
        return self.read(df.schema)

    def _read(self, schema: StructType | None) -> DataFrame | None:
        if not self.exists():
            return None
        self._spark.catalog.refreshTable(self._identifier)
        df = self._spark.table(self._identifier)
        return df if schema is None else conform_to_schema(df, schema)

    def _fitted(self, df: DataFrame) -> DataFrame:
        """Create the table or add any missing columns, then conform `df` to the table schema."""
        if self.exists():
            self.check_accepts(df.schema)
            existing_columns = {name.lower() for name in self.read().columns}
            if new_fields := [
                field
                for field in df.schema
                if field.name.lower() not in existing_columns
            ]:
                columns_ddl = StructType(new_fields).toNullable().toDDL()
                self._spark.sql(
                    f"ALTER TABLE {self._identifier} ADD COLUMNS ({columns_ddl})"
                )
        else:
            columns_ddl = df.schema.toNullable().toDDL()
            self._spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema}")
            self._spark.sql(
                f"CREATE TABLE {self._identifier} ({columns_ddl}) USING {self._format}"
            )
        return conform_to_schema(df, self._spark.table(self._identifier).schema)

    def _details(self) -> dict[str, str]:
        metadata_rows = self._spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._identifier}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}

    def _move_to_new_files(self, df: DataFrame, details: Mapping[str, str]) -> None:
        """Write to a new versioned location and repoint the table. Old files are not deleted."""
        if "# Partition Information" in details or "Num Buckets" in details:
            raise WriteRefused(
                f"{self.name} has partitions or buckets and cannot be replaced"
            )
        location = f"{_VERSION_SUFFIX.sub('', details['Location'])}.v{uuid.uuid4().hex}"
        df.write.format(details["Provider"]).save(location)
        self._spark.sql(
            f"ALTER TABLE {self._identifier} SET LOCATION {to_sql_literal(location)}"
        )

    def _refuse(self, write_id: str | None) -> None:
        if write_id is not None:
            raise WriteRefused(
                f"{self.name} cannot recognise a repeated write; use a FolderStore"
            )
