"""Optional rule kinds that a deployment enables by passing them as `extra_kinds`."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from feedgate.contracts.rules import Rule, RuleKind
from feedgate.errors import ContractError
from feedgate.functions.checksums import passes_luhn
from feedgate.functions.names import column
from feedgate.operators.joins import lookup_join
from feedgate.storage.scratch import CheckpointedFrame, checkpoint_with_metrics

LUHN = RuleKind("LUHN", lambda rule: ~passes_luhn(rule.value.cast("string")))


def make_lookup_rule_kind(key_sets: Mapping[str, DataFrame]) -> RuleKind:
    """Create a rule kind that rejects non-null values missing from a lookup table.

    `key_sets` maps names to single-column DataFrames, and a rule references one by name:
    `{"col": "to_account", "rule": "lookup", "keys": "accounts"}`. Each key set is deduplicated
    once, regardless of how many rules use it, and may be of any size.
    """

    @cache
    def get_lookup_keys(name: str) -> CheckpointedFrame:
        if name not in key_sets:
            raise ContractError(f"unknown key set {name!r}")
        return checkpoint_with_metrics(
            key_sets[name].toDF("key").distinct().withColumn("known", lit(True))
        )

    def get_flag_name(rule: Rule) -> str:
        return f"_{rule.column_name}_in_{rule.settings['keys']}"

    def add_match_flag(df: DataFrame, rule: Rule) -> DataFrame:
        if get_flag_name(rule) in df.columns:
            return df
        aliases = {rule.column_name: "key", get_flag_name(rule): "known"}
        lookup = get_lookup_keys(rule.settings["keys"]).select(**aliases)
        return lookup_join(df, lookup, [rule.column_name], "left")

    def is_orphan(rule: Rule) -> Column:
        return rule.value.isNotNull() & column(get_flag_name(rule)).isNull()

    return RuleKind(
        "LOOKUP", is_orphan, required=("col", "keys"), prepare=add_match_flag
    )
