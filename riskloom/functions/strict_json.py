"""Strict JSON parsing built on ``from_json``, which keeps parsing in the JVM.

By default ``from_json`` ignores trailing content after the first value, and returns the same text
for the string "true" and the boolean true. Two preprocessing steps address these limitations:

* A space is inserted after every double quote. This is harmless outside strings, and it gives every
  key and string value a leading space that distinguishes it from other JSON values.
* The input is wrapped in an array that ends with a sentinel. The sentinel has no leading space, so
  the input cannot forge it, and it is the second element only if the input is exactly one value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    concat,
    from_json,
    get,
    lit,
    replace,
    transform,
    when,
)

from riskloom.functions.numbers import finite_sql, parse_number_sql
from riskloom.functions.sql_text import quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def prefix_strings(json_col: str) -> Column:
    """Prefix every string in the JSON with a space, as this module's other functions expect."""
    return replace(json_col, lit('"'), lit('" '))


def object_values(prefixed_json: Column, keys: Sequence[str]) -> Column:
    """Return each key's last value as a string, or null if the input is not a single JSON object.

    A missing key or null value produces a null element.
    """
    fields = ", ".join(f"{quoted(' ' + key)}: STRING" for key in keys)
    return _extract_single_value(
        _parse_with_sentinel(prefixed_json, '{"end":1}', f"STRUCT<{fields}, end: INT>"),
        lambda sentinel: sentinel["end"] == 1,
        lambda record: array(*[record[" " + key] for key in keys]),
    )


def array_members(prefixed_json: Column) -> Column:
    """Return the elements as prefixed text, or null if the input is not a single JSON array."""
    return _extract_single_value(
        _parse_with_sentinel(prefixed_json, '["end"]', "ARRAY<STRING>"),
        lambda sentinel: array_contains(sentinel, "end"),
        lambda elements: elements,
    )


def as_numbers(array_col: str) -> Column:
    """Convert numbers, numeric strings and booleans (1/0) to finite doubles, all else to null."""
    expr = f"CASE v WHEN 'true' THEN 1D WHEN 'false' THEN 0D ELSE {parse_number_sql('v')} END"
    return F.expr(
        f"transform(transform({quoted(array_col)}, v -> {expr}), n -> {finite_sql('n')})"
    )


def _parse_with_sentinel(
    prefixed_json: Column, sentinel: str, element_type: str
) -> Column:
    """Parse the input and sentinel into ``values``, setting ``damaged`` on a parse error."""
    wrapped = concat(lit('{"values":['), prefixed_json, lit(f",{sentinel}]}}"))
    return from_json(
        wrapped, f"values ARRAY<{element_type}>, damaged STRING", _STRICT_JSON_OPTIONS
    )


def _extract_single_value(
    parsed: Column, is_sentinel: Callable, extract: Callable
) -> Column:
    """Extract the first value if the second is the sentinel, evaluating ``parsed`` only once."""

    def unwrap(result: Column) -> Column:
        first = get(result["values"], 0)
        second = get(result["values"], 1)
        is_valid = result["damaged"].isNull() & first.isNotNull() & is_sentinel(second)
        return when(is_valid, extract(first))

    return transform(array(parsed), unwrap)[0]
