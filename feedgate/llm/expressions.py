"""Column expressions shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    element_at,
    flatten,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from feedgate.functions.names import column

_SCAN_BLOCK_SIZE = 128
_HASH_BUCKETS = 2**52


def text_or_empty(col_name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(column(col_name)), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def uniform_hash(*cols: Column | str) -> Column:
    """Hash columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(*cols), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often it is referenced.

    Spark does not eliminate common subexpressions inside lambdas or across conditional branches.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array, with an initial value of 0.

    Appending to an array copies it, so the scan runs in blocks to stay efficient on long arrays.
    """
    zero = lit(0).cast("long")

    def scan(elements: Column, initial: Column) -> Column:
        return aggregate(
            elements,
            F.array(initial).cast("array<long>"),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def split_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(array, start, _SCAN_BLOCK_SIZE))

    def reduce_block(block: Column) -> Column:
        return aggregate(block, zero, lambda acc, x: combine(acc, x))

    def scan_with_offsets(blocks: Column, offsets: Column) -> Column:
        return flatten(
            transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, _SCAN_BLOCK_SIZE),
            )
        )

    def scan_blocks(blocks: Column) -> Column:
        offsets = scan(transform(blocks, reduce_block), zero)
        return let(offsets, lambda bound: scan_with_offsets(blocks, bound))

    return let(let(values, split_blocks), scan_blocks)
