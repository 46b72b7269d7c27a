"""Column types supported in data contracts."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from feedgate.errors import ContractError

# Contract type names mapped to Spark types. decimal(p,s) is parsed separately.
SIMPLE_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "float": FloatType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}
DECIMAL_PATTERN = r"decimal *\( *([0-9]{1,2}) *, *([0-9]{1,2}) *\)"
MAX_DECIMAL_DIGITS = 38


def parse_type(type_name: str) -> DataType:
    """Parse a contract type name into a Spark type, ignoring case and surrounding whitespace."""
    normalized = str(type_name).strip().lower()
    if normalized in SIMPLE_TYPES:
        return SIMPLE_TYPES[normalized]
    if match := re.fullmatch(DECIMAL_PATTERN, normalized):
        precision, scale = map(int, match.groups())
        if max(scale, 1) <= precision <= MAX_DECIMAL_DIGITS:
            return DecimalType(precision, scale)
    raise ContractError(f"unknown type {type_name!r}")
