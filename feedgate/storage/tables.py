"""Abstract interfaces for table storage backends."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgate.errors import SchemaConflictError
from feedgate.operators.frames import empty_frame


class Store(ABC):
    """A set of named tables."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str) -> Table:
        """Return a handle to a table such as `lake.intake.orders`, whether or not it exists yet."""

    def check_names(self, names: Iterable[str]) -> None:
        """Raise `WriteRefused` if any of these tables could never be created in this store."""


class Table(ABC):
    """A table whose schema can evolve by adding columns, but not by changing their types."""

    # Whether each append's rows are identifiable, so that they can be read back and a
    # retried append can be detected.
    keeps_writes_apart: ClassVar[bool]

    def __init__(self, spark: SparkSession, name: str):
        self.name = name
        self._spark = spark

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created, even if it has no rows."""

    @abstractmethod
    def append(self, df: DataFrame, write_id: str | None = None) -> DataFrame:
        """Append rows and return them, creating the table and any new columns as needed.

        If `keeps_writes_apart` is true, the rows are read back from storage, and a `write_id` makes
        the call idempotent: once a write with that id has committed, retries append nothing.
        """

    @abstractmethod
    def replace(self, df: DataFrame, write_id: str | None = None) -> DataFrame:
        """Atomically overwrite the table with `df` and return the stored rows.

        `df` may be derived from this table. See `append` for `write_id`.
        """

    @abstractmethod
    def _read(self, schema: StructType | None) -> DataFrame | None:
        """Read the table as described in `read`, or return None if it does not exist."""

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. Columns added after a row was written are null for that row.

        If `schema` is given, the result has exactly its columns and a missing table reads as empty.
        """
        df = self._read(schema)
        if df is not None:
            return df
        if schema is None:
            raise FileNotFoundError(f"Table {self.name} does not exist")
        return empty_frame(self._spark, schema)

    def columns(self) -> StructType:
        """Return the schema of the table, which must exist."""
        return self.read().schema

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        write_id: str | None = None,
    ) -> None:
        """Atomically replace a subset containing all rows for these keys with `transform(subset)`.

        The subset is the whole table unless the backend can prune by key. For a missing table, it
        has no rows and no columns.
        """
        self.replace(transform(self._everything()), write_id)

    def compact(self) -> None:
        """Compact many small appends into a few well-sized files."""
        self.replace(self.read().hint("rebalance"))

    def check_accepts(self, schema: StructType) -> None:
        """Raise `SchemaConflictError` if `schema` conflicts with an existing column's type."""
        if not self.exists():
            return
        stored_types = {
            field.name.lower(): field.dataType.simpleString()
            for field in self.columns()
        }
        for field in schema:
            new_type = field.dataType.simpleString()
            stored_type = stored_types.get(field.name.lower(), new_type)
            if stored_type != new_type:
                raise SchemaConflictError(
                    f"{self.name} stores {field.name} as {stored_type}, not {new_type}"
                )

    def _everything(self) -> DataFrame:
        return self.read(None if self.exists() else StructType())
