"""Load the files in a batch that belong to a single dataset.

All files are parsed in one scan and stored with a fixed number of writes, regardless of file count.
The result is equivalent to processing them sequentially in path order: each file has its own
run id and succeeds or fails independently.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, format_string, lit, when

from feedgate.columns import CORRUPT_RECORD, INGEST_TS, RUN_ID, SOURCE_FILE
from feedgate.contracts.model import ReadMode, WriteMode
from feedgate.errors import Outage, SchemaConflictError, WriteRefused
from feedgate.functions.names import quoted
from feedgate.operators.frames import conform_to_schema, empty_frame
from feedgate.operators.joins import lookup_join
from feedgate.plans.isolation import JOB_FAILURES, format_failure_message
from feedgate.plans.layers import Layers
from feedgate.sources.batching import is_compressed
from feedgate.sources.landing import LandingZone
from feedgate.storage.ledger import ATTEMPT_COLUMNS
from feedgate.storage.scratch import CheckpointedFrame, Stage, checkpoint_with_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The load attempts (`failure` is null on success), parsed records and rejected records."""

    attempts: DataFrame
    records: DataFrame
    rejected: DataFrame


class DatasetLoad:
    """Load a set of files with one attempt per file. Call `screen` first, then `write`.

    Neither step raises on file or table errors; the affected attempts are marked as failed instead.
    If a job failure cannot be attributed to a file, the attempts end without an outcome and
    `outage` holds the cause. Call `finish` after the outcomes are committed.
    """

    def __init__(
        self,
        layers: Layers,
        landing: LandingZone,
        attempts: CheckpointedFrame,
        listed_bytes: int,
        stage: Stage,
        stop_on_failure: bool,
    ):
        self.attempts = attempts
        self.outage: Outage | None = None
        self._layers = layers
        self._contract = layers.contract
        self._landing = landing
        self._listed_bytes = listed_bytes
        self._stage = stage
        self._stop_on_failure = stop_on_failure
        self._started_at = datetime.now(UTC)
        self._staged: DataFrame | None = None
        self._given_up = False
        self._overwriting: DataFrame | None = None

    def screen(self) -> None:
        """Run pre-write checks and mark invalid attempts as failed, without writing any table."""
        contract = self._contract
        with self._giving_up_on_error():
            self._check_tables()
            # Spark's readers miss some corruption in compressed files, so always check them.
            if self.attempts.metrics["compressed_files"]:
                self._fail_damaged(self._sound().where(is_compressed()))
            if contract.bind_by_name:
                self._without_damaged(self._fail_foreign_headers)
            if self._bronze_can_be_the_parsed_copy():
                return
            self._staged = self._parse_into(self._stage)
            if contract.read_mode == ReadMode.FAILFAST:
                self._fail_malformed_files(self._staged)
            if contract.write_mode == WriteMode.ERROR:
                self._fail(
                    when(col("file_path") > self._sound_path(F.min), self._refusal())
                )

    def write(self) -> LoadResult:
        """Write to the Bronze, Silver and Quarantine tables."""
        if not self._given_up:
            with self._giving_up_on_error():
                records_df = self._write_bronze()
                rejected_df = self._layers.distribute(records_df)
                return LoadResult(self.attempts.frame, records_df, rejected_df)
        empty_df = empty_frame(self._layers.store.spark, self._contract.bronze_schema)
        return LoadResult(self.attempts.frame, empty_df, empty_df)

    def finish(self) -> None:
        """In overwrite mode, remove the superseded snapshot from Bronze."""
        if self._overwriting is not None and not self._given_up:
            self._layers.bronze.replace(self._overwriting)

    def _check_tables(self) -> None:
        layers, contract = self._layers, self._contract
        if contract.write_mode == WriteMode.ERROR and layers.bronze.exists():
            raise WriteRefused(self._refusal())
        if contract.write_mode == WriteMode.APPEND:
            layers.bronze.check_accepts(contract.bronze_schema)
        layers.silver.check_accepts(contract.bronze_schema)
        layers.quarantine.check_accepts(contract.quarantine_schema)

    def _bronze_can_be_the_parsed_copy(self) -> bool:
        """Return whether every row can be appended to Bronze and read back without staging."""
        return (
            self._contract.write_mode == WriteMode.APPEND
            and self._contract.read_mode != ReadMode.FAILFAST
            and self._layers.bronze.keeps_writes_apart
        )

    def _write_bronze(self) -> DataFrame:
        """Write Bronze in the contract's write mode and return the rows of all non-failed files."""
        bronze = self._layers.bronze
        mode = self._contract.write_mode
        if self._staged is None:
            return self._parse_into(bronze.append)
        valid_run_ids_df = self._sound().select(**{RUN_ID: "run_id"})
        accepted_df = lookup_join(self._staged, valid_run_ids_df, [RUN_ID], "left_semi")
        records_df = conform_to_schema(accepted_df, self._contract.bronze_schema)
        if mode == WriteMode.APPEND:
            bronze.append(records_df)
        elif mode == WriteMode.OVERWRITE or not bronze.exists():
            # Overwrite mode keeps only the last file; other modes create the table from the first.
            selected_path = self._sound_path(
                F.max if mode == WriteMode.OVERWRITE else F.min
            )
            if selected_path is not None:
                self._overwrite(records_df.where(col(SOURCE_FILE) == selected_path))
        return records_df

    def _overwrite(self, snapshot_df: DataFrame) -> None:
        """Append a new snapshot, keeping the previous one readable until the new one commits.

        If the contract has changed a column's type, the schemas conflict and the table is replaced.
        """
        bronze = self._layers.bronze
        with suppress(SchemaConflictError):
            if bronze.exists():
                bronze.check_accepts(snapshot_df.schema)
                bronze.append(snapshot_df)
                is_new = col(INGEST_TS) == self._started_at
                self._overwriting = bronze.read(snapshot_df.schema).where(is_new)
                return
        bronze.replace(snapshot_df)

    def _parse_into(self, write: Stage) -> DataFrame:
        return self._without_damaged(lambda: write(self._parse(self._sound())))

    def _without_damaged[Result](self, job: Callable[[], Result]) -> Result:
        """Run a job on the non-failed files; on failure, retry once without unreadable files."""
        try:
            return job()
        except JOB_FAILURES:
            logger.warning("Looking for unreadable files of %s", self._contract.dataset)
            if not self._fail_damaged(self._sound()):
                raise
        return job()

    def _fail_damaged(self, attempts: CheckpointedFrame) -> int:
        """Check all files in one pass, mark corrupt ones as failed and return their count."""
        corrupt_files = checkpoint_with_metrics(
            self._landing.inspect(self._contract, attempts).where("damage IS NOT NULL")
        )
        if corrupt_files.rows:
            self._fail(
                col("damage"),
                self.attempts.frame.join(corrupt_files.frame, "run_id", "left"),
            )
        return corrupt_files.rows

    def _fail_foreign_headers(self) -> None:
        unmatched_headers_df = self._landing.foreign_headers(
            self._contract, self._sound()
        )
        message = expr("'The header names no declared field: ' || left(header, 200)")
        self._fail(
            message, self.attempts.frame.join(unmatched_headers_df, "file_path", "left")
        )

    def _parse(self, attempts: CheckpointedFrame) -> DataFrame:
        records_df = self._landing.records(self._contract, attempts, self._listed_bytes)
        data_columns = [
            quoted(name)
            for name in records_df.columns
            if name not in (SOURCE_FILE, RUN_ID)
        ]
        ingest_ts_expr = f"TIMESTAMP '{self._started_at.isoformat()}' AS {INGEST_TS}"
        return records_df.selectExpr(*data_columns, SOURCE_FILE, ingest_ts_expr, RUN_ID)

    @contextmanager
    def _giving_up_on_error(self) -> Iterator[None]:
        dataset = self._contract.dataset
        try:
            yield
        except (WriteRefused, AnalysisException) as error:
            logger.warning(
                "Loading %s failed: %s", dataset, format_failure_message(error)
            )
            self._fail(lit(format_failure_message(error)))
            self._given_up = True
        except JOB_FAILURES as error:
            self.outage = Outage(f"{dataset}: {format_failure_message(error)}")
            self.attempts = self.attempts.where("false")
            self._given_up = True

    def _fail_malformed_files(self, parsed_df: DataFrame) -> None:
        message = format_string(
            "Mode FAILFAST met %d malformed record(s), such as: %s",
            count(CORRUPT_RECORD),
            F.min(CORRUPT_RECORD),
        )
        malformed_df = (
            parsed_df.where(f"{CORRUPT_RECORD} IS NOT NULL")
            .groupBy(col(RUN_ID).alias("run_id"))
            .agg(message.alias("malformed"))
        )
        self._fail(
            col("malformed"), self.attempts.frame.join(malformed_df, "run_id", "left")
        )

    def _fail(self, reason: Column, attempts: DataFrame | None = None) -> None:
        """Mark attempts with a non-null `reason` as failed.

        With `stop_on_failure`, also drop all attempts after the first failure in path order.
        """
        attempts = self.attempts.frame if attempts is None else attempts
        updated_df = attempts.select(
            *ATTEMPT_COLUMNS, coalesce("failure", reason).alias("failure")
        )
        self.attempts = checkpoint_with_metrics(
            updated_df, first=expr("min(if(failure IS NULL, NULL, file_path))")
        )
        first_failed_path = self.attempts.metrics["first"]
        if self._stop_on_failure and first_failed_path is not None:
            self.attempts = self.attempts.where(col("file_path") <= first_failed_path)

    def _sound(self) -> CheckpointedFrame:
        return self.attempts.where("failure IS NULL")

    def _sound_path(self, agg_func: Callable[[str], Column]) -> str | None:
        return self._sound().frame.agg(agg_func("file_path")).first()[0]

    def _refusal(self) -> str:
        return (
            f"{self._contract.bronze_table} already exists and the write mode is error"
        )
