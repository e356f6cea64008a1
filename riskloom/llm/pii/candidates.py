"""Extract candidate PII spans and their surrounding context.

The patterns run in linear time: they match only at the start of a run of their characters, and
their repeated groups are possessive, which also prevents recursion in Java's regex engine.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    concat,
    contains,
    exists,
    flatten,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from riskloom.functions.columns import let

KINDS = ("email", "ip", "card", "phone", "ssn", "secret")

_CHARS_BEFORE = 32
_CHARS_AFTER = 8


def extract_digits(value: Column) -> Column:
    """Return only the ASCII digits of a string."""
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 if its check digit is valid."""

    def luhn_term(char: Column, index: Column) -> Column:
        digit = (F.ascii(char) - ord("0")) * (1 + index % 2)
        return when(digit > 9, digit - 9).otherwise(digit)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda total, term: (total + term) % 10)


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}")


def _is_card(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda d: length(d).between(13, 19) & (luhn_remainder(d) == 0),
    )


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


class CandidateGenerator(NamedTuple):
    """A regex that generates candidates. Matches that pass ``verify`` are always treated as PII.

    Every match contains at least one of the ``hints``, so they serve as a cheap prefilter.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...]
    verify: Callable[[Column], Column] = lambda value: lit(False)


_DIGITS = tuple("0123456789")
_LOCAL_PART_CHARS = "[A-Za-z0-9._%+-]"
_AT_PATTERN = r"(?: ?[\[({](?:at|AT|@)[\])}] ?| AT | @ )"
_DOT_PATTERN = r"(?: ?[\[({](?:dot|DOT|\.)[\])}] ?| dot | DOT |\.)"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHARS})){_LOCAL_PART_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _DIGITS, _is_ipv4_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _DIGITS, _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", ("+",), _is_phone),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL_PART_CHARS}){_LOCAL_PART_CHARS}++{_AT_PATTERN}[A-Za-z0-9-]++(?:{_DOT_PATTERN}[A-Za-z0-9-]++)++",
        ("@", "[", "(", "{", " AT "),
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])", (":",)
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]{4}\1){2}[0-9]{3,4}(?![0-9])",
        _DIGITS,
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3} )?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-])"
        r"[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])|(?<![0-9])0[0-9](?:[ .][0-9]{2}){4}(?![0-9])",
        _DIGITS,
    ),
    CandidateGenerator("phone", r"(?<![0-9])[0-9]{9,11}(?![0-9])", _DIGITS),
    CandidateGenerator(
        "ssn", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])", _DIGITS
    ),
    CandidateGenerator(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+", _DIGITS
    ),
)


def find_candidates(text: Column) -> Column:
    """Return an array of the matches from all generators, which may overlap.

    Each match has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``value``, the
    context ``before`` and ``after`` it, and a ``verified`` flag.
    """
    by_hints: dict[tuple, list[Column]] = {}
    for generator in GENERATORS:
        by_hints.setdefault(generator.hints, []).append(_find_matches(text, generator))
    candidates = [
        when(_contains_any(text, hints), concat(*matches))
        for hints, matches in by_hints.items()
    ]
    return flatten(array_compact(F.array(*candidates)))


def _contains_any(text: Column, hints: tuple[str, ...]) -> Column:
    return exists(lit(list(hints)), lambda hint: contains(text, hint))


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return the generator's matches as candidate structs.

    Spark's regex extraction returns no offsets, so they are derived from match and gap lengths.
    """

    def build_candidates(values: Column, gaps: Column) -> Column:
        def to_candidate(end: Column, index: Column) -> Column:
            value = values[index]
            return struct(
                lit(generator.kind).alias("kind"),
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                right(gaps[index], lit(_CHARS_BEFORE)).alias("before"),
                substring(gaps[index + 1], 1, _CHARS_AFTER).alias("after"),
                generator.verify(value).alias("verified"),
            )

        segment_lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, lambda a, b: a + b), to_candidate)

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, generator.pattern))
        return let(gaps, lambda bound_gaps: build_candidates(values, bound_gaps))

    return let(regexp_extract_all(text, lit(generator.pattern), 0), locate_matches)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-negative integer array in ``log(n)`` passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        zero = lit(0)
        return transform(
            acc,
            lambda value, index: combine(
                value, coalesce(get(acc, index - stride), zero)
            ),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return let(values.cast("array<int>"), scan)
