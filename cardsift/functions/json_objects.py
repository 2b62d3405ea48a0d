"""Strict JSON object parsing that preserves the original representation of values.

`from_json` alone ignores text after the closing brace and reformats numbers ('12000000.0' becomes
'1.2E7'). This module works around both with built-in expressions, so parsing stays in the JVM.

Spark's parser limits still apply. Input is rejected if it is nested more than 998 levels deep, or
has a key longer than 50,000 characters or a value longer than 20 million.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_VALUE_END = r"\s*+[,\]}]"
# Short integers, and short decimals without a trailing zero, round-trip unchanged.
_STABLE_NUMBER = r"(?:0|-?[1-9]\d{0,30}|-?(?:[1-9]\d{0,6}|0(?!\.000))\.\d{0,7}[1-9])"
_UNSTABLE_VALUE = (
    rf"[:,\[]\s*+(?={_NUMBER}{_VALUE_END})(?!{_STABLE_NUMBER}{_VALUE_END})"
)
# Captures everything up to the next unquoted number, then that number if it is a complete value.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?={_VALUE_END})'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def make_sentinel(text: Column) -> Column:
    """Build a sentinel from the text's own hash so that it does not occur in the text."""
    return concat(lit("<"), F.hex(xxhash64(text)), lit(">"))


def has_unstable_number(text: Column) -> Column:
    """Check whether the text contains a number that the parser might reformat or reject."""
    return text.rlike(_UNSTABLE_VALUE)


def parse_with_sentinels(
    text: Column, sentinel: Column, is_unstable: Column, keys: Sequence[str]
) -> Column:
    """Parse the text as the middle element of a three-element array, between two sentinels.

    The array keeps that shape only if the text is exactly one JSON value. When `is_unstable` is true,
    numbers are first quoted and wrapped in sentinels to preserve their formatting at any depth.
    """
    replacement = concat(lit('$1"'), sentinel, lit("$2"), sentinel, lit('"'))
    text = when(is_unstable, regexp_replace(text, _NEXT_NUMBER, replacement)).otherwise(
        text
    )
    prefix = lit('{"items":[{"_seal":"')
    suffix = lit('"}]}')
    wrapped_json = concat(
        prefix, sentinel, lit('"},'), text, lit(',{"_seal":"'), sentinel, suffix
    )
    fields = ", ".join(f"`{key}` STRING" for key in (*keys, "_seal"))
    return from_json(
        wrapped_json,
        f"items ARRAY<STRUCT<{fields}>>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )


def extract_valid_object(parsed_col: str, sentinel_col: str) -> Column:
    """Return the `parse_with_sentinels` fields, or null unless the input was exactly one valid object."""
    items = f"{parsed_col}.items"
    sentinels_match = " AND ".join(
        f"get({items}, {index})._seal = {sentinel_col}" for index in (0, 2)
    )
    is_valid = (
        f"{parsed_col}.corrupt IS NULL AND size({items}) = 3 AND {sentinels_match}"
    )
    return expr(f"if({is_valid}, get({items}, 1), NULL)")


def restore_original_value(
    value_sql: str, sentinel_col: str, is_unstable_col: str
) -> Column:
    """Strip the sentinels and quotes that were added around the numbers in a parsed value."""
    stripped_sql = (
        f"""regexp_replace({value_sql}, '"?' || {sentinel_col} || '"?', '')"""
    )
    return expr(f"if({is_unstable_col}, {stripped_sql}, {value_sql})")
