"""Incremental maintenance of an SCD Type 2 history table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedgate.errors import WriteRefused
from feedgate.functions.names import quoted
from feedgate.operators.frames import conform_to_schema, union_with_label
from feedgate.operators.history import (
    HistorySpec,
    deduplicate_observations,
    select_history_records,
    build_versions,
)
from feedgate.operators.joins import lookup_join
from feedgate.storage.scratch import checkpoint_frame, checkpoint_with_metrics
from feedgate.storage.tables import Store


class HistoryTable:
    """An SCD Type 2 table and the `<name>_observations` table it is derived from.

    Versions alone cannot handle late-arriving rows: if a late change falls between two
    observations of the same state, the second one starts a new version, so it must be retained.
    """

    def __init__(self, store: Store, name: str, spec: HistorySpec):
        self.spec = spec
        self._versions = store.table(name)
        self._observations = store.table(f"{name}_observations")

    def read(self) -> DataFrame:
        """Return all versions in the history table."""
        return self._versions.read()

    def replace(self, df: DataFrame) -> None:
        """Rebuild the history from scratch using the given observations."""
        observations = deduplicate_observations(
            select_history_records(df, self.spec), self.spec
        )
        self._versions.replace(
            build_versions(self._observations.replace(observations), self.spec)
        )

    def merge(self, df: DataFrame) -> None:
        """Merge a batch of observations by rebuilding the versions of the affected keys.

        The merge is idempotent and safe to retry after an interruption. An empty batch writes
        nothing, except to create the history if it does not exist.
        """
        if not self._versions.exists():
            self.replace(df)
            return
        if not self._observations.exists():
            raise WriteRefused(
                f"{self._versions.name} exists but is no history; rebuild it first"
            )
        spec = self.spec
        batch = select_history_records(df, self.spec)
        keys = checkpoint_with_metrics(
            batch.selectExpr(*map(quoted, spec.keys)).distinct()
        )
        if not keys.rows:
            return
        stored_observations = lookup_join(
            self._observations.read(batch.schema), keys, spec.keys, "left_semi"
        )
        # Deduplication prefers the stored observation, so nothing is written twice.
        candidates = union_with_label(
            "_is_stored", {True: stored_observations, False: batch}
        )
        observations = checkpoint_frame(deduplicate_observations(candidates, spec))
        rebuilt_versions = build_versions(observations, spec)

        def replace_affected_versions(existing: DataFrame) -> DataFrame:
            unaffected = lookup_join(
                conform_to_schema(existing, rebuilt_versions.schema),
                keys,
                spec.keys,
                "left_anti",
            )
            return unaffected.unionByName(rebuilt_versions)

        self._observations.append(
            observations.where("NOT _is_stored").drop("_is_stored")
        )
        self._versions.rewrite(keys.frame, replace_affected_versions)
