"""Run summaries returned to the caller. Per-file details are in the system tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class DatasetResult:
    """File counts, record counts and the first failure for one dataset in a run."""

    dataset: str
    processed_files: int = 0
    failed_files: int = 0
    records: int = 0
    invalid_records: int = 0
    first_failure: str | None = None

    def __add__(self, other: DatasetResult) -> DatasetResult:
        return DatasetResult(
            self.dataset,
            self.processed_files + other.processed_files,
            self.failed_files + other.failed_files,
            self.records + other.records,
            self.invalid_records + other.invalid_records,
            self.first_failure or other.first_failure,
        )


class IngestionError(RuntimeError):
    """Raised when a run stops at a failed file. The failure is already in the system tables."""

    def __init__(self, results: Sequence[DatasetResult]):
        self.results = list(results)
        super().__init__(
            "; ".join(
                f"{r.dataset}: {r.first_failure}" for r in results if r.first_failure
            )
        )


def summarise(outcomes_df: DataFrame) -> list[DatasetResult]:
    """Aggregate file outcomes into one result per dataset."""
    first_failure_expr = (
        "min_by(file_path || ': ' || failure, nvl2(failure, file_path, NULL))"
    )
    totals_df = outcomes_df.groupBy("dataset").agg(
        expr("count_if(failure IS NULL) AS processed_files"),
        expr("count(failure) AS failed_files"),
        expr("sum(record_count) AS records"),
        expr("sum(invalid_count) AS invalid_records"),
        expr(f"{first_failure_expr} AS first_failure"),
    )
    return [DatasetResult(**row.asDict()) for row in totals_df.collect()]
