"""Upserts and insert-only merges for tables with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from feedgate.functions.names import quoted
from feedgate.operators.dedup import latest_per_key
from feedgate.operators.frames import union_all, union_with_label
from feedgate.operators.joins import fits_broadcast, lookup_join, null_safe_join
from feedgate.storage.scratch import CheckpointedFrame, checkpoint_with_metrics

MERGE_ACTION = "_merge_action"

_IS_STORED = "_is_stored"
_WAS_STORED = "_was_stored"


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **totals: Column,
) -> DataFrame:
    """Return the target after an SCD Type 1 merge, with `_merge_action`: INSERT, UPDATE or KEEP.

    An unchanged row retains its action from an earlier merge; KEEP marks rows that no merge has
    inserted or updated.

    A change replaces the entire row, and only if it is strictly later by `order_by`. Replacement
    is therefore idempotent, and late-arriving rows never overwrite newer ones. `totals` are
    columns that accumulate over the versions of a key, such as `seen=F.sum("seen")`.

    When the changed keys can be broadcast, the rest of the target passes through without a shuffle.
    """
    latest = checkpoint_with_metrics(latest_per_key(changes, keys, order_by, **totals))
    return upsert_latest(target, latest, keys, order_by, **totals)


def upsert_latest(
    target: DataFrame,
    latest: CheckpointedFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **totals: Column,
) -> DataFrame:
    """Upsert changes that are already deduplicated to one row per key. See `upsert`."""
    changed_keys = latest.select(*keys)
    prior_action = [MERGE_ACTION] if MERGE_ACTION in target.columns else []
    target = target.withColumn(MERGE_ACTION, coalesce(*prior_action, lit("KEEP")))
    unchanged_dfs = []
    if fits_broadcast(changed_keys):
        unchanged_dfs.append(lookup_join(target, changed_keys, keys, "left_anti"))
        target = lookup_join(target, changed_keys, keys, "left_semi")
    candidates = union_with_label(_IS_STORED, {True: target, False: latest.frame})
    deduplicated = latest_per_key(
        candidates,
        keys,
        [*order_by, _IS_STORED],
        **totals,
        **{_WAS_STORED: F.max(_IS_STORED)},
    )
    action_sql = (
        f"if({_IS_STORED}, {MERGE_ACTION}, if({_WAS_STORED}, 'UPDATE', 'INSERT'))"
    )
    merged = deduplicated.withColumn(MERGE_ACTION, expr(action_sql)).drop(
        _IS_STORED, _WAS_STORED
    )
    return union_all([merged, *unchanged_dfs])


def get_rows_to_insert(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest incoming row for each key not in the target, for an insert-only merge."""
    latest = checkpoint_with_metrics(latest_per_key(incoming, keys, order_by))
    incoming_keys = latest.select(*keys)
    existing_keys = target.selectExpr(*map(quoted, keys))
    if fits_broadcast(incoming_keys):
        existing_keys = lookup_join(existing_keys, incoming_keys, keys, "left_semi")
    return null_safe_join(latest.frame, existing_keys.distinct(), keys, "left_anti")
