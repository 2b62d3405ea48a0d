"""Shared column expressions for strings and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    split,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_POSITION_BITS = 31


def split_on_spaces(text: Column) -> Column:
    """Split on spaces and drop empty tokens. Several times faster than regex-matching each word."""
    return array_remove(split(text, " "), "")


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def indexes(count: Column) -> Column:
    """Return the array from 0 to `count - 1`, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark would otherwise re-evaluate it for each element when it is referenced inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def winnow(
    hashes: Column, starts: Column, width_fn: Callable[[Column], Column | int]
) -> Column:
    """Return the distinct zero-based positions of the minimum hash in each window.

    A window begins at each of `starts` and spans `width_fn(start)` hashes. Ties resolve to the
    leftmost position. Selection depends only on the window's contents, so two sequences that share
    a window select the same offset within it.
    """

    def pack_sort_key(hash_value: Column, position: Column) -> Column:
        return shiftleft(hash_value, _POSITION_BITS).bitwiseOR(position.cast("long"))

    def find_window_minima(keys: Column) -> Column:
        return transform(
            starts, lambda start: array_min(F.slice(keys, start + 1, width_fn(start)))
        )

    min_keys = array_distinct(let(transform(hashes, pack_sort_key), find_window_minima))
    return transform(
        min_keys, lambda key: key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
    )
