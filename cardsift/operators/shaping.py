"""Helpers for building projections and reports."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each value with its key, wrapping non-Column values as literals."""
    return [lit(value).alias(name) for name, value in columns.items()]


def select_without_inlining(
    df: DataFrame, passthrough_cols: Sequence[str], columns: Mapping[str, Column]
) -> DataFrame:
    """Select `passthrough_cols` and evaluate the expensive `columns` exactly once per row.

    After a plain select, Spark inlines an expression into every downstream filter that uses it, so
    a row would be parsed once per rule. A single-row generator acts as an optimization barrier.
    """
    return df.select(*passthrough_cols, inline(array(struct(*alias_columns(columns)))))


def explode_variants(
    df: DataFrame, variants: Iterable[Mapping[str, object]], *passthrough_cols: str
) -> DataFrame:
    """Explode each row into one row per variant, e.g. to unpivot an aggregate into checks."""
    return df.select(
        *passthrough_cols, inline(array(*(struct(*alias_columns(v)) for v in variants)))
    )
