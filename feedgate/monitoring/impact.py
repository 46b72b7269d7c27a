"""Impact analysis of a draft contract against stored rows before it is activated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedgate.columns import SOURCE_FILE
from feedgate.contracts.model import Contract
from feedgate.operators.frames import add_missing_columns
from feedgate.operators.validation import Validator

_EFFECT_SQL = """
    CASE WHEN size(new_errors) = 0 THEN 'RELEASED'
         WHEN size(old_errors) = 0 THEN 'QUARANTINED'
         ELSE 'OTHER_REASONS' END"""


def compare_validation_results(
    bronze: DataFrame, active: Contract, draft: Contract
) -> DataFrame:
    """Count Bronze rows whose validation errors change under a draft, by old and new errors.

    Fields that only the draft declares are null in these rows, as they would be after a rebuild.
    Errors are sorted so that reordering rules does not count as a change.
    """
    df = add_missing_columns(bronze, draft.bronze_schema)
    for errors_col, contract in {"old_errors": active, "new_errors": draft}.items():
        df = Validator(contract.rules).with_errors(df, errors_col)
    # Aggregate before filtering so that the rules are not re-evaluated for the comparison.
    file_counts = df.groupBy(
        expr("sort_array(old_errors) AS old_errors"),
        expr("sort_array(new_errors) AS new_errors"),
        SOURCE_FILE,
    ).agg(expr("count_if(sort_array(old_errors) <> sort_array(new_errors)) AS changed"))
    return (
        file_counts.where("changed > 0")
        .groupBy(expr(_EFFECT_SQL).alias("effect"), "old_errors", "new_errors")
        .agg(expr("sum(changed) AS row_count"), expr("count(1) AS file_count"))
    )
