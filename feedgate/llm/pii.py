"""Detect and redact PII with built-in Spark expressions, row by row and without a shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words
raise or lower their scores. Patterns are possessive and match only from the start of a character
run, so they take linear time and cannot overflow the stack on any input.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    flatten,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from feedgate.functions.checksums import passes_luhn
from feedgate.functions.names import column
from feedgate.llm.expressions import let, prefix_scan

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

_UTF32_WIDTH = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    `clue` is a cheap prefilter regex that every match contains; texts without it are skipped.
    A validated match starts at `score`, which is boosted near a `raised_by` keyword and
    penalized near a `lowered_by` keyword.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    confirms: Callable[[Column], Column] = isnotnull
    raised_by: tuple[str, ...] = ()
    lowered_by: tuple[str, ...] = ()


def passes_mod97(iban: Column) -> Column:
    """Return whether an IBAN has a valid length and mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(iban, "^(.{4})(.*)", "$2$1")
    characters = regexp_extract_all(rotated, lit("[A-Z0-9]"), 0)
    return size(characters).between(15, 34) & (
        aggregate(characters, lit(0), update_remainder) == 1
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(min_digits, max_digits)
        & passes_luhn(digits),
    )


def _has_valid_ipv4_octets(address: Column) -> Column:
    return forall(split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _has_valid_ipv6_groups(address: Column) -> Column:
    num_groups = regexp_count(address, lit("[^:]+"))
    num_double_colons = regexp_count(address, lit("::"))
    return ((num_double_colons == 0) & (num_groups == 8)) | (
        (num_double_colons == 1) & (num_groups < 8)
    )


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_IP_CONTEXT_WORDS = ("ip", "address", "host", "client", "login")
_NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
    "version",
    "build",
)

EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    clue="@",
    score=0.9,
    raised_by=("email", "mail", "contact", "courriel", "correo"),
)
IP = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    clue=r"[0-9]\.[0-9]",
    score=0.75,
    confirms=_has_valid_ipv4_octets,
    raised_by=_IP_CONTEXT_WORDS,
    lowered_by=_NEGATIVE_CONTEXT_WORDS,
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[\x20-]?[0-9])++",
    clue="[0-9]",
    score=0.85,
    confirms=_make_card_validator(16, 19),
    raised_by=_CARD_CONTEXT_WORDS,
    lowered_by=_NEGATIVE_CONTEXT_WORDS,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    clue=r"\+[0-9]",
    score=0.8,
    confirms=lambda match: F.length(_extract_digits(match)).between(8, 15),
    raised_by=_PHONE_CONTEXT_WORDS,
    lowered_by=_NEGATIVE_CONTEXT_WORDS,
)
RECOGNIZERS = (
    EMAIL,
    IP,
    CARD,
    PHONE,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        clue="[0-9]{2}",
        score=0.9,
        confirms=passes_mod97,
        raised_by=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!:?\w)",
        clue=r":\p{XDigit}",
        score=0.6,
        confirms=_has_valid_ipv6_groups,
        raised_by=_IP_CONTEXT_WORDS,
    ),
    # The next two recognizers match standard digit groupings, so they also detect consecutive
    # numbers, which CARD and PHONE read as a single run and reject as too long.
    Recognizer(
        "grouped_card",
        r"(?<![\w.+-])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        clue="[0-9]{4}",
        score=0.6,
        confirms=_make_card_validator(16, 16),
        raised_by=_CARD_CONTEXT_WORDS,
        lowered_by=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "grouped_phone",
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        clue=r"\+[0-9]",
        score=0.6,
        raised_by=_PHONE_CONTEXT_WORDS,
        lowered_by=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "short_card",
        r"(?<![\w.+-])[34][0-9]{3}([ -]?)[0-9]{6}\1[0-9]{3,5}\b",
        clue="[0-9]{6}",
        score=0.3,
        confirms=_make_card_validator(13, 15),
        raised_by=_CARD_CONTEXT_WORDS,
        lowered_by=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}\b",
        clue="[0-9]{3}",
        score=0.3,
        raised_by=_PHONE_CONTEXT_WORDS,
        lowered_by=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b",
        clue="-[0-9]{2}-",
        score=0.3,
        raised_by=("ssn", "social security", "taxpayer"),
        lowered_by=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer("access_key", r"\bA[KS]IA[A-Z0-9]{16}\b", clue="A[KS]IA", score=0.9),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{16,}+",
        clue="[0-9]",
        score=0.3,
        confirms=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        raised_by=("password", "passwd", "secret", "token", "key", "apikey", "bearer"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
    output_col: str = "pii_spans",
) -> DataFrame:
    """Add a column of all PII spans (kind, start, end, score) that score at least `min_score`.

    Offsets are 0-based code point positions with an exclusive end. Spans are ordered by
    recognizer, then by start. Spans of the same kind never overlap. Spans of different kinds
    may, but if their offsets are identical only the first kind is reported. Context never lowers
    an email, IP address, card or international phone number below the default `min_score`. Null
    or empty text has no spans. Rows are processed independently, so duplicates are preserved.
    """
    return docs.withColumn(
        output_col, _detect_spans(column(text_col), recognizers, min_score)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span found by `detect_pii` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans merge into one placeholder named after the earliest span, with ties going
    to the longest, then the highest-scoring. All rows are kept, and text without spans,
    including null, is unchanged.
    """
    original = column(text_col)

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _redact_spans(original, spans)).otherwise(original)

    return docs.withColumn(
        text_col, let(_detect_spans(original, recognizers, min_score), redact)
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    if not recognizers:
        raise ValueError("At least one recognizer is needed")
    candidates = array(
        *[_find_candidates(text, recognizer) for recognizer in recognizers]
    )
    with_valid_matches = F.filter(
        candidates, lambda result: array_contains(result["confirmed"], True)
    )
    scored_spans = flatten(
        transform(with_valid_matches, lambda result: _score_spans(text, result))
    )
    return _deduplicate_spans(
        F.filter(scored_spans, lambda span: span["score"] >= min_score)
    )


def _find_candidates(text: Column, recognizer: Recognizer) -> Column:
    """Return a recognizer's matches, validation flags and settings; null if `clue` is not found."""

    def build_result(matches: Column) -> Column:
        return struct(
            matches.alias("matches"),
            transform(matches, lambda match: recognizer.confirms(match)).alias(
                "confirmed"
            ),
            lit(recognizer.kind).alias("kind"),
            lit(recognizer.pattern).alias("pattern"),
            lit(recognizer.score).alias("score"),
            lit(_keyword_pattern(recognizer.raised_by)).alias("raised_by"),
            lit(_keyword_pattern(recognizer.lowered_by)).alias("lowered_by"),
        )

    regex_matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return when(text.rlike(recognizer.clue), let(regex_matches, build_result))


def _keyword_pattern(keywords: Sequence[str]) -> str:
    alternation = "|".join(map(re.escape, keywords)) or "(?!)"
    return rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})"


def _score_spans(text: Column, candidates: Column) -> Column:
    """Return a scored span for each validated match.

    Spark does not return match offsets, so they are derived from the cumulative lengths of the
    matches and the gaps between them.
    """

    def compute_score(context: Column) -> Column:
        boost = when(rlike(context, candidates["raised_by"]), CONTEXT_BOOST).otherwise(
            0.0
        )
        penalty = when(
            rlike(context, candidates["lowered_by"]), CONTEXT_PENALTY
        ).otherwise(0.0)
        return F.round(least(candidates["score"] + boost - penalty, lit(1.0)), 6)

    def build_span(end: Column, index: Column, code_points: Column) -> Column:
        start = end - F.length(candidates["matches"][index])
        left_context = _utf32_substring(
            code_points, greatest(start - CONTEXT_CHARS, lit(0)), start
        )
        context = concat_ws(
            "\n", left_context, _utf32_substring(code_points, end, end + CONTEXT_CHARS)
        )
        fields = {
            "kind": candidates["kind"],
            "start": start,
            "end": end,
            "score": let(context, compute_score),
        }
        span = struct(*[value.alias(name) for name, value in fields.items()])
        return when(candidates["confirmed"][index], span)

    matches = candidates["matches"]
    gaps = F.slice(split(text, candidates["pattern"]), 1, size(matches))
    segment_lengths = zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )
    end_offsets = prefix_scan(segment_lengths, operator.add)

    def build_spans(code_points: Column) -> Column:
        return transform(
            end_offsets, lambda end, index: build_span(end, index, code_points)
        )

    return F.filter(let(_encode_utf32(text), build_spans), isnotnull)


def _deduplicate_spans(spans: Column) -> Column:
    def add_sort_key(span: Column, index: Column) -> Column:
        entry = struct(index.alias("at"), span.alias("span"))
        return struct(
            array(span["start"], span["end"]).alias("stretch"), entry.alias("entry")
        )

    def keep_first_per_range(sorted_spans: Column) -> Column:
        def is_first(keyed_span: Column, index: Column) -> Column:
            return ~keyed_span["stretch"].eqNullSafe(
                get(sorted_spans, index - 1)["stretch"]
            )

        return sort_array(F.filter(sorted_spans, is_first)["entry"])["span"]

    return let(sort_array(transform(spans, add_sort_key)), keep_first_per_range)


def _redact_spans(text: Column, spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            (-span["score"]).alias("surest_first"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    def splice_placeholders(
        sorted_spans: Column, max_ends: Column, code_points: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            segment = concat(
                _utf32_substring(code_points, prev_end, span["start"]), placeholder
            )
            return when(span["start"] >= prev_end, segment)

        length = octet_length(code_points) / _UTF32_WIDTH
        suffix = _utf32_substring(code_points, element_at(max_ends, -1), length)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        bindings = struct(
            max_ends.alias("reach"), _encode_utf32(text).alias("code_points")
        )
        return let(
            bindings,
            lambda bound: splice_placeholders(
                sorted_spans, bound["reach"], bound["code_points"]
            ),
        )

    return let(sort_array(transform(spans, add_sort_key)), redact_sorted_spans)


def _encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32; each UTF-8 substring would need a scan from the start."""
    return encode(text, "UTF-32")


def _utf32_substring(code_points: Column, start: Column, end: Column) -> Column:
    byte_start = start * _UTF32_WIDTH + 1
    byte_length = (end - start) * _UTF32_WIDTH
    byte_slice = substring(code_points, byte_start.cast("int"), byte_length.cast("int"))
    # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
    return decode(concat(lit(_UTF32_BOM), byte_slice), "UTF-32")
