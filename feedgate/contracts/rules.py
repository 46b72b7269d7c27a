"""Validation rules and the rule kinds available to contracts.

A rule kind builds a predicate that is true for rows that violate the rule. Predicates follow SQL's
three-valued logic: a check that evaluates to null passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from types import MappingProxyType
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from feedgate.errors import ContractError
from feedgate.functions.names import column


@dataclass(frozen=True)
class RuleKind:
    """Defines how one kind of rule is evaluated.

    code: the error code, reported as `<column>:<code>` unless `describe` overrides the message.
    broken: builds the predicate that is true for failing rows.
    required: settings that a rule of this kind must have.
    prepare: adds the helper columns that `broken` needs, for checks that use data outside the row.
    """

    code: str
    broken: Callable[[Rule], Column]
    required: tuple[str, ...] = ("col",)
    describe: Callable[[Rule], str] | None = None
    prepare: Callable[[DataFrame, Rule], DataFrame] | None = None


@dataclass(frozen=True)
class Rule:
    """One entry in a contract's `validations`."""

    kind: RuleKind
    settings: Mapping[str, Any]

    @property
    def column_name(self) -> str | None:
        return self.settings.get("col")

    @property
    def value(self) -> Column:
        """The column being validated."""
        return column(self.settings["col"])

    @property
    def error_text(self) -> str:
        if self.kind.describe:
            return self.kind.describe(self)
        return f"{self.column_name}:{self.kind.code}"

    def broken(self) -> Column:
        """Return a predicate that is true for rows violating the rule, otherwise false or null."""
        is_violated = self.kind.broken(self)
        if self.column_name and self.settings.get("when_not_null"):
            return self.value.isNotNull() & is_violated
        return is_violated


def _is_out_of_range(rule: Rule) -> Column:
    # A missing bound is null, and comparing with null never fails a row.
    return ~rule.value.between(rule.settings.get("min"), rule.settings.get("max"))


def _is_not_in_set(rule: Rule) -> Column:
    # Exclude nulls explicitly: Spark evaluates NOT IN on an empty list as true, even for null.
    return rule.value.isNotNull() & ~rule.value.isin(rule.settings["values"])


def _format_expression_error(rule: Rule) -> str:
    message = rule.settings.get("message")
    return (
        f"{rule.kind.code}:{rule.settings['expression']}"
        if message is None
        else str(message)
    )


NOT_NULL = RuleKind("NOT_NULL", lambda rule: rule.value.isNull())
PARSE_ERROR = RuleKind("PARSE_ERROR", lambda rule: rule.value.isNotNull())
RANGE = RuleKind("RANGE", _is_out_of_range)
REGEX = RuleKind(
    "REGEX",
    lambda rule: ~rule.value.rlike(rule.settings["pattern"]),
    ("col", "pattern"),
)
IN_SET = RuleKind("IN_SET", _is_not_in_set, ("col", "values"))
EXPRESSION = RuleKind(
    "EXPR_FAIL",
    lambda rule: ~expr(rule.settings["expression"]),
    required=("expression",),
    describe=_format_expression_error,
)

BUILT_IN_KINDS: Mapping[str, RuleKind] = MappingProxyType(
    {
        "not_null": NOT_NULL,
        "regex": REGEX,
        "range": RANGE,
        "in": IN_SET,
        "expr": EXPRESSION,
    }
)


def parse_rules(
    validations: Iterable[Mapping[str, Any]],
    extra_kinds: Mapping[str, RuleKind] | None = None,
) -> tuple[Rule, ...]:
    """Parse a contract's `validations` into rules; `extra_kinds` extends the built-in kinds."""
    kinds = {**BUILT_IN_KINDS, **(extra_kinds or {})}
    rules = []
    for settings in validations:
        name = settings.get("rule")
        if name not in kinds:
            raise ContractError(f"unknown rule {name!r}")
        if missing := [
            key for key in kinds[name].required if settings.get(key) is None
        ]:
            raise ContractError(f"rule {name!r} lacks {', '.join(missing)}")
        rules.append(Rule(kinds[name], dict(settings)))
    return tuple(rules)


def build_not_null_rules(*column_names: str) -> tuple[Rule, ...]:
    """Build a NOT_NULL rule for each of the given non-nullable columns."""
    return tuple(Rule(NOT_NULL, {"col": name}) for name in column_names)
