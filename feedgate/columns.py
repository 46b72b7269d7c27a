"""Metadata columns that the engine adds to a feed's source fields."""

from pyspark.sql.types import ArrayType, StringType, StructField, TimestampType

SOURCE_FILE = "_source_file"
INGEST_TS = "_ingest_ts"
RUN_ID = "_run_id"
ERRORS = "_errors"
RAW_LINE = "_raw_line"
CORRUPT_RECORD = "_corrupt_record"

LINEAGE_COLUMNS = (SOURCE_FILE, INGEST_TS, RUN_ID)

LINEAGE_FIELDS = (
    StructField(SOURCE_FILE, StringType()),
    StructField(INGEST_TS, TimestampType()),
    StructField(RUN_ID, StringType()),
)
ERRORS_FIELD = StructField(ERRORS, ArrayType(StringType()))
