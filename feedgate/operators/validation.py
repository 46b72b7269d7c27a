"""Row-level validation against data quality rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_except, lit, when

from feedgate.columns import ERRORS
from feedgate.contracts.model import Contract
from feedgate.contracts.rules import REGEX, Rule
from feedgate.errors import ContractError
from feedgate.operators.frames import empty_frame
from feedgate.session import with_contract_semantics

IS_VALID = "_is_valid"


class Validator:
    """Applies a list of rules as one flat, code-generated projection.

    The plan grows linearly with the number of rules and needs no shuffle. Row validity is a
    simple predicate that short-circuits on the first error and can often be pushed down to
    Parquet to skip clean data. The full list of errors is only built when requested.
    """

    def __init__(self, rules: Iterable[Rule]):
        self._rules = tuple(rules)
        checks = [(rule.broken(), rule.error_text) for rule in self._rules]
        self._is_invalid = _any_of([is_violated for is_violated, _ in checks])
        self._is_valid = ~self._is_invalid.eqNullSafe(True)
        null_string = lit(None).cast("string")
        messages = array(
            null_string,
            *[when(is_violated, message) for is_violated, message in checks],
        )
        # array_except drops the nulls from passing rules and deduplicates, preserving order.
        self._errors = array_except(messages, array(null_string))

    def check_fits(self, contract: Contract, spark: SparkSession) -> None:
        """Raise `ContractError` if a rule cannot run on the contract's schema. Reads no data."""
        patterns = [
            rule.settings["pattern"] for rule in self._rules if rule.kind is REGEX
        ]
        try:
            self.valid(empty_frame(spark, contract.bronze_schema))
            for pattern in patterns:
                # Compile eagerly, since Spark only compiles a pattern once it has a value to match.
                spark._jvm.java.util.regex.Pattern.compile(pattern)
        except (AnalysisException, IllegalArgumentException) as error:
            message = str(error).partition(";\n")[0]
            raise ContractError(f"{contract.dataset}: {message}") from error

    def with_errors(self, df: DataFrame, errors_col: str = ERRORS) -> DataFrame:
        """Add a column of each row's distinct error messages, in rule order."""
        return self._apply(df, added={errors_col: self._errors})

    def with_verdict(self, df: DataFrame) -> DataFrame:
        """Add the `_is_valid` flag to each row."""
        return self._apply(df, added={IS_VALID: self._is_valid})

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule."""
        return self._apply(df, keep=self._is_valid)

    def invalid(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate any rule, with their `_errors`."""
        return self._apply(df, keep=self._is_invalid, added={ERRORS: self._errors})

    def _apply(
        self,
        df: DataFrame,
        keep: Column | None = None,
        added: dict[str, Column] | None = None,
    ) -> DataFrame:
        result = df
        for rule in self._rules:
            if rule.kind.prepare:
                result = rule.kind.prepare(result, rule)
        helper_cols = [] if result is df else set(result.columns) - set(df.columns)

        def filter_and_annotate(prepared: DataFrame) -> DataFrame:
            filtered = prepared if keep is None else prepared.where(keep)
            return filtered.withColumns(added) if added else filtered

        result = with_contract_semantics(result, filter_and_annotate)
        return result.drop(*helper_cols) if helper_cols else result


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
