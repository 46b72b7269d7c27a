"""Triage of rejected rows: error breakdowns, unresolved keys, sampling and fix prioritization."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    row_number,
    xxhash64,
)

from feedgate.columns import ERRORS, INGEST_TS, SOURCE_FILE
from feedgate.functions.names import column, quoted
from feedgate.operators.frames import local_frame, union_all, union_with_label
from feedgate.operators.joins import lookup_join
from feedgate.operators.validation import IS_VALID
from feedgate.storage.scratch import CheckpointedFrame, checkpoint_with_metrics

# Up to this many distinct error combinations are ranked on the driver, without more Spark jobs.
MAX_LOCAL_COMBINATIONS = 10_000


def reason_breakdown(validated_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count affected rows, affected files and single-error rows per dataset and error text.

    `validated_dfs` holds all rows of each dataset, valid or not, with their `_errors`.
    """
    combined = union_with_label(
        "dataset",
        {name: df.select(SOURCE_FILE, ERRORS) for name, df in validated_dfs.items()},
    )
    # Also count every row under a null error text to get the total row count in the same scan.
    exploded = combined.withColumn(
        "error_text", expr(f"explode(array_prepend({ERRORS}, string(NULL)))")
    )
    counts = exploded.groupBy("dataset", "error_text").agg(
        expr("count(1) AS row_count"),
        expr(f"count_if(size({ERRORS}) = 1) AS sole_count"),
        expr(f"count(DISTINCT {SOURCE_FILE}) AS file_count"),
    )
    row_share = col("row_count") / F.max("row_count").over(
        Window.partitionBy("dataset")
    )
    return counts.withColumn("row_share", row_share).where("error_text IS NOT NULL")


def find_unresolved_keys(
    validated: DataFrame, silver: DataFrame, key: str
) -> DataFrame:
    """Return keys with rejected rows that no valid row of the same or a later load has corrected.

    `validated` is the Bronze table with the `_is_valid` flag.
    """
    keyed_rows = validated.where(column(key).isNotNull()).select(
        column(key), INGEST_TS, IS_VALID
    )
    combined = union_all(
        [keyed_rows, silver.select(column(key), lit(True).alias(IS_VALID))]
    )
    unresolved_keys = (
        combined.groupBy(column(key))
        .agg(
            expr(f"max(if({IS_VALID}, {INGEST_TS}, NULL)) AS last_valid"),
            expr(f"max(if({IS_VALID}, NULL, {INGEST_TS})) AS last_rejected"),
            expr(f"bool_or({IS_VALID}) AS has_older_version"),
        )
        .where(
            "last_rejected IS NOT NULL AND (last_valid >= last_rejected) IS NOT TRUE"
        )
    )
    return (
        lookup_join(
            keyed_rows.where(f"NOT {IS_VALID}"),
            checkpoint_with_metrics(unresolved_keys),
            [key],
        )
        .where(f"(last_valid >= {INGEST_TS}) IS NOT TRUE")
        .groupBy(column(key))
        .agg(
            expr("count(1) AS unresolved_rows"),
            expr(f"min({INGEST_TS}) AS unresolved_since"),
            expr("bool_or(has_older_version) AS has_older_version"),
        )
    )


def sample_per_reason(
    rejected: DataFrame, columns: Sequence[str], size: int = 20
) -> DataFrame:
    """Return a deterministic, uniform sample of up to `size` rows per error text.

    Each row is hashed to a pseudo-random sort key (`lot`), and the smallest keys are selected.
    Duplicate rows would share one key and be undersampled, so a group of n duplicates instead
    gets the lowest order statistics of n independent exponential variates, built from their
    spacings (Renyi, 1953). Each task keeps only its local top-k, so skew toward one error text
    does not cause a bottleneck.
    """
    output_cols = [*map(quoted, columns), ERRORS]
    # A plain explode would make Spark re-evaluate the rules to filter out empty arrays.
    groups = (
        rejected.groupBy(*output_cols)
        .count()
        .withColumn("error_text", explode_outer(ERRORS))
    )
    uniform_sql = f"(shiftrightunsigned(xxhash64(seed, nth), 11) + 0.5D) / {2**53}L"
    indices_sql = f"sequence(0, least(count, {size}) - 1)"
    spacings_sql = (
        f"transform({indices_sql}, nth -> -ln({uniform_sql}) / (count - nth))"
    )
    candidates = (
        groups.withColumn("seed", xxhash64("error_text", *output_cols))
        .withColumn("spacings", expr(spacings_sql))
        .withColumn("copy", expr("explode(sequence(1, size(spacings)))"))
        .withColumn(
            "lot", expr("aggregate(slice(spacings, 1, copy), 0D, (sum, x) -> sum + x)")
        )
    )
    window = Window.partitionBy("error_text").orderBy("lot", *output_cols)
    sampled = candidates.withColumn("sample_no", row_number().over(window)).where(
        f"sample_no <= {size}"
    )
    totals = groups.groupBy("error_text").agg(F.sum("count").alias("error_rows"))
    return sampled.join(totals, "error_text").select(
        "error_text", "sample_no", "error_rows", *output_cols
    )


def prioritize_fixes(
    rejected: DataFrame, max_local: int = MAX_LOCAL_COMBINATIONS
) -> DataFrame:
    """Rank error texts greedily by how many more rows each fix would release from quarantine.

    A row is released once all its errors are fixed. Ties are broken by most affected rows, then
    by ascending error text. Rows are first aggregated to a count per error combination. Each fix
    merges combinations, and runs as a Spark job while more than `max_local` of them remain.
    """
    fixes: list[tuple[str, int]] = []
    remaining = _count_error_combinations(
        rejected.selectExpr(f"sort_array({ERRORS}) AS open", "1L AS rows")
    )
    while remaining.rows > max_local:
        error, released = _select_best_fix(remaining.frame)
        fixes.append((error, released))
        remaining = _count_error_combinations(
            remaining.frame.withColumn("open", array_remove("open", error))
        )
    fixes += _rank_fixes_locally(
        [(set(errors), count) for errors, count in remaining.frame.collect()]
    )
    running_totals = list(accumulate(released for _, released in fixes))
    return local_frame(
        rejected.sparkSession,
        [
            (i + 1, *fix, running_totals[-1] - running_totals[i])
            for i, fix in enumerate(fixes)
        ],
        "round_no int, error_text string, released_rows bigint, remaining_rows bigint",
    )


def _count_error_combinations(df: DataFrame) -> CheckpointedFrame:
    return checkpoint_with_metrics(
        df.groupBy("open")
        .agg(F.sum("rows").alias("rows"))
        .where("rows * size(open) > 0")
    )


def _select_best_fix(combinations: DataFrame) -> tuple[str, int]:
    error_counts = (
        combinations.withColumn("text", explode("open"))
        .groupBy("text")
        .agg(
            expr("sum(if(size(open) = 1, rows, 0)) AS released"),
            expr("sum(rows) AS borne"),
        )
    )
    best = error_counts.orderBy(desc("released"), desc("borne"), "text").first()
    return best.text, best.released


def _rank_fixes_locally(
    combinations: list[tuple[set[str], int]],
) -> Iterator[tuple[str, int]]:
    while combinations:
        affected, released = Counter(), Counter()
        for errors, count in combinations:
            for error in errors:
                affected[error] += count
                released[error] += count if len(errors) == 1 else 0
        *_, best = min(
            (-released[error], -count, error) for error, count in affected.items()
        )
        yield best, released[best]
        combinations = [
            (errors - {best}, count)
            for errors, count in combinations
            if errors != {best}
        ]
