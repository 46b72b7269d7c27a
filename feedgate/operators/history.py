"""SCD Type 2 history: one row for each period in which a key's tracked columns are unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lead, row_number
from pyspark.sql.types import DateType

from feedgate.columns import INGEST_TS
from feedgate.functions.instants import SECONDS_PER_HOUR, epoch_period
from feedgate.functions.names import quoted
from feedgate.operators.dedup import latest_per_key


@dataclass(frozen=True)
class HistorySpec:
    """Column configuration for an SCD Type 2 history.

    keys: the business key columns that identify the entity.
    time: the event time column, either a date or a timestamp.
    tracked: a change in any of these columns starts a new version; comparison is null-safe.
    arrival: the arrival time column. Of several records with the same key and time, the latest
        to arrive is kept, with ties broken by the greatest tracked columns, in order.
    """

    keys: Sequence[str]
    time: str
    tracked: Sequence[str]
    arrival: str = INGEST_TS


def select_history_records(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Select the columns needed to build a history, dropping rows with a null event time."""
    columns = map(quoted, [*spec.keys, spec.time, spec.arrival, *spec.tracked])
    return df.where(f"{quoted(spec.time)} IS NOT NULL").selectExpr(*columns)


def deduplicate_observations(records: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keep the latest arrival per key and event time from `select_history_records` output."""
    return latest_per_key(
        records, [*spec.keys, spec.time], [spec.arrival, *spec.tracked]
    )


def build_history(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build SCD Type 2 versions from rows that may be duplicated or out of order."""
    return build_versions(
        deduplicate_observations(select_history_records(df, spec), spec), spec
    )


def build_versions(observations: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build versions with `effective_from`, exclusive `effective_to` and `is_current`.

    Expects the output of `deduplicate_observations`. Window partition size is bounded by the
    time range, even for hot keys. With a date column, a key has at most one observation per day,
    and its versions also get a `version_no`. With a timestamp column it may have any number, so
    changes are detected per hour and only the hour boundaries are merged.
    """
    keys = [quoted(key) for key in spec.keys]
    states = observations.selectExpr(
        *keys,
        f"{quoted(spec.time)} AS effective_from",
        f"struct({', '.join(map(quoted, spec.tracked))}) AS _state",
    )
    if isinstance(states.schema["effective_from"].dataType, DateType):
        window = Window.partitionBy(*keys).orderBy("effective_from")
        versions = _detect_changes(states, keys)
        id_cols = [*keys, row_number().over(window).alias("version_no")]
    else:
        hourly = states.withColumn(
            "_hour", epoch_period("effective_from", SECONDS_PER_HOUR)
        )
        versions = _merge_hourly_changes(
            _detect_changes(hourly, [*keys, "_hour"]), keys
        )
        id_cols = keys
    return versions.select(
        *id_cols,
        "_state.*",
        "effective_from",
        "effective_to",
        expr("effective_to IS NULL AS is_current"),
    )


def _detect_changes(states: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Keep each window partition's first row and state changes, end-dating each at the next."""
    window = Window.partitionBy(*partition_cols).orderBy("effective_from")
    return (
        states.withColumn("_before", lag("_state").over(window))
        .where("NOT _state <=> _before")
        .withColumns(
            {
                "_opens_group": expr("_before IS NULL"),
                "effective_to": lead("effective_from").over(window),
            }
        )
        .drop("_before")
    )


def _merge_hourly_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the changes detected per hour into versions.

    Only an hour's first and last change depend on other hours: the first may repeat the previous
    hour's final state, and the last has no `effective_to` yet. These boundary rows, at most two
    per hour, share one window partition per key. All other changes are final and remain
    partitioned by hour.
    """
    inner_hour = expr("if(_opens_group OR effective_to IS NULL, NULL, _hour)")
    window = Window.partitionBy(*keys, "_inner_hour")
    lookahead = window.orderBy(desc("effective_from")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_unchanged = col("_state").eqNullSafe(
        lag("_state").over(window.orderBy("effective_from"))
    )
    next_start = F.min(expr("if(_repeats, effective_to, effective_from)")).over(
        lookahead
    )
    return (
        changes.withColumn("_inner_hour", inner_hour)
        .withColumn("_repeats", col("_opens_group") & is_unchanged)
        .withColumn("effective_to", coalesce("effective_to", next_start))
        .where("NOT _repeats")
    )
