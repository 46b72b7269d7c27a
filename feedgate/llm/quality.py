"""Heuristic document quality rules, evaluated as a cascade of built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from feedgate.functions.names import column
from feedgate.llm.cascade import TextMetric, TextRule, first_failed_rule, profile_rules
from feedgate.llm.expressions import let, unique_column_name

SAMPLE_ROWS = 2000

_SPACE = r"\x20\x09-\x0D"
_WORD = f"[^{_SPACE}]+"
_NGRAM_SIZE = 3
_START_BITS = 31


def _count_chars(char_class: str, text: Column) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))


def _duplicate_lines(text: Column) -> Column:
    """Return the non-blank lines that duplicate an earlier line."""

    def filter_duplicates(lines: Column) -> Column:
        return F.filter(lines, lambda line, i: line == get(lines, i - 1))

    return let(sort_array(_non_blank_lines(text)), filter_duplicates)


def _split_words(text: Column) -> Column:
    """Split text into words. Splitting on a literal character is faster than matching each word."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key is not unique. The key must be the items' primary sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return let(sort_array(items), filter_duplicates)


def _repeated_ngram_starts(words: Column) -> Column:
    """Return the start indices of repeated word trigrams, in ascending order.

    Sorting makes equal trigrams adjacent, so the cost is O(n log n). Spark sorts numbers far
    faster than structs, so each trigram is first packed into a long, with its hash in the high
    bits and its start index in the low bits. Only trigrams that share a hash are compared as text.
    """

    def pack_ngram(word: Column, i: Column) -> Column:
        ngram_hash = xxhash64(
            word, *[words[i + offset] for offset in range(1, _NGRAM_SIZE)]
        )
        return shiftleft(ngram_hash, _START_BITS).bitwiseOR(i)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        phrase = concat_ws(
            " ", *[words[start + offset] for offset in range(_NGRAM_SIZE)]
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    start_words = F.slice(words, 1, greatest(size(words) - (_NGRAM_SIZE - 1), lit(0)))
    candidates = _find_duplicates_by_key(
        transform(start_words, pack_ngram), lambda n: shiftright(n, _START_BITS)
    )
    repeated = _find_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram["phrase"]
    )
    return sort_array(repeated["start"])


def _count_repeated_ngram_words(text: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text."""

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(_NGRAM_SIZE))
        )
        return aggregate(increments, lit(0), lambda acc, words: acc + words)

    return let(let(_split_words(text), _repeated_ngram_starts), count_covered_words)


WORD_COUNT = TextMetric("n_words", lambda text: size(_split_words(text)))
WORD_CHAR_COUNT = TextMetric(
    "word_chars", lambda text: length(text) - _count_chars(_SPACE, text)
)
SYMBOL_COUNT = TextMetric("n_symbols", lambda text: _count_chars("#*$%&|<>", text))
DUP_LINE_COUNT = TextMetric("n_dup_lines", lambda text: size(_duplicate_lines(text)))
REPEAT_WORD_COUNT = TextMetric("n_repeat_words", _count_repeated_ngram_words)
CHAR_COUNT = TextMetric("text_chars", length)
LETTER_COUNT = TextMetric("n_letters", lambda text: _count_chars(r"\p{L}\p{M}", text))
UPPERCASE_COUNT = TextMetric("n_capitals", lambda text: _count_chars(r"\p{Lu}", text))
DUP_LINE_CHAR_COUNT = TextMetric(
    "dup_line_chars", lambda text: length(array_join(_duplicate_lines(text), ""))
)

TOO_SHORT = TextRule("too_short", (WORD_COUNT,), lambda words: words < 50)
REPEATED_PHRASES = TextRule(
    "repeated_phrases",
    (REPEAT_WORD_COUNT, WORD_COUNT),
    lambda repeated, words: 100 * repeated > 50 * words,
)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    TextRule(
        "many_symbols",
        (SYMBOL_COUNT, WORD_COUNT),
        lambda symbols, words: 100 * symbols > 10 * words,
    ),
    TextRule(
        "odd_word_length",
        (WORD_CHAR_COUNT, WORD_COUNT),
        lambda chars, words: (chars < 2 * words) | (chars > 15 * words),
    ),
    TextRule(
        "few_letters",
        (LETTER_COUNT, WORD_CHAR_COUNT),
        lambda letters, chars: 100 * letters < 50 * chars,
    ),
    TextRule(
        "mostly_capitals",
        (UPPERCASE_COUNT, LETTER_COUNT),
        lambda uppercase, letters: 100 * uppercase > 60 * letters,
    ),
    TextRule(
        "repeated_lines",
        (DUP_LINE_CHAR_COUNT, CHAR_COUNT),
        lambda repeated, chars: 100 * repeated > 30 * chars,
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[TextRule] = RULES,
    report: Sequence[TextMetric] = (),
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
    output: str = "rejected_by",
) -> DataFrame:
    """Add the metrics in `report` and the name of a rule the full text fails (null if all pass).

    A sample of about `sample_rows` rows is used only to order the rules. It affects which rule is
    reported when several fail, never whether a row is rejected. Null text is treated as empty and
    is therefore too short; a value exactly at a threshold passes. Rows are evaluated independently
    without a shuffle, so duplicates are preserved and empty input produces empty output.
    """
    text_col = coalesce(column(text), lit(""))
    ordered_rules = (
        profile_rules(docs, text_col, rules, sample_rows).ordered(rules, known=report)
        if rules
        else []
    )
    with_metrics = docs.withColumns(
        {metric.name: metric.of(text_col) for metric in report}
    )
    metric_cols = {metric: column(metric.name) for metric in report}
    return with_metrics.withColumn(
        output, first_failed_rule(text_col, ordered_rules, metric_cols)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[TextRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving the input schema."""
    reason_col = unique_column_name(docs, "rejected_by")
    evaluated = evaluate_quality(
        docs, rules, sample_rows=sample_rows, text=text, output=reason_col
    )
    return evaluated.where(col(reason_col).isNull()).drop(reason_col)
