"""Sums, means and rates that are computed exactly and rounded only once.

A sum of doubles depends on the order of its terms, and therefore on partitioning. Summing decimals
makes published figures reproducible to the cent.

No decimal type covers the range of a double, so amounts are aggregated in two stages. First,
`money_partial_sums` computes exact partial sums per `magnitude`, which can be stored and merged.
Then `money_sum` or `money_mean` combines them.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    lit,
    log10,
    nullif,
    pmod,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

_MONEY_TYPE = "decimal(38,18)"
_INTEGER_TYPE = "decimal(38,0)"
_COUNT_TYPE = "decimal(19,0)"


def rounded_quotient(total: Column, count: Column, scale: int) -> Column:
    """Divide a decimal by a count, rounding half away from zero. Return null if the count is 0."""
    # Decimal division rounds its result. Truncate the quotient to one extra digit first to avoid
    # double rounding.
    divisor = nullif(count, lit(0)).cast(_COUNT_TYPE)
    remainder = total % (divisor * lit(Decimal(10) ** -(scale + 1)))
    return F.round((total - remainder) / divisor, scale)


def percent(count: Column, total: Column, scale: int) -> Column:
    """Return 100 * count / total for two counts, rounded half up, or null if `total` is 0."""
    return rounded_quotient(count.cast(_COUNT_TYPE) * 100, total, scale).cast("double")


def integer_sum(value: Column) -> Column:
    """Sum an integer column as a decimal to avoid overflow."""
    return F.sum(value.cast(_COUNT_TYPE))


def integer_mean(value: Column, scale: int) -> Column:
    """Average an integer column as a decimal, rounding half away from zero."""
    return rounded_quotient(integer_sum(value), F.count(value), scale)


def magnitude(amount: Column) -> Column:
    """Return the base-10 exponent used to scale an amount before summing, as a grouping key.
    It is 0 below 1e20, and otherwise small enough to preserve all 17 digits of a double.
    """
    exponent = floor(log10(F.abs(amount)) / 5) * 5 - 17
    return when(F.abs(amount) >= 1e20, exponent).otherwise(0).cast("long")


def money_partial_sums(amount: Column) -> Column:
    """Sum the integer and fractional parts of amounts separately within one magnitude group."""
    decimal_amount = amount.try_cast(_MONEY_TYPE)
    scaled_amount = (amount / F.pow(lit(10), magnitude(amount))).try_cast(_INTEGER_TYPE)
    whole = coalesce(floor(decimal_amount).cast(_INTEGER_TYPE), scaled_amount)
    return merge_partial_sums(
        struct(whole.alias("whole"), pmod(decimal_amount, lit(1)).alias("fraction"))
    )


def merge_partial_sums(partial_sums: Column) -> Column:
    """Merge `money_partial_sums` results within one magnitude group."""
    fraction = F.sum(partial_sums["fraction"].cast(_MONEY_TYPE))
    return struct(
        F.sum(partial_sums["whole"]).alias("whole"), fraction.alias("fraction")
    )


def _exact_total(partial_sums: Column) -> Column:
    """Return the decimal total, or null if any amount has a magnitude above 0. Any remainder past
    the third decimal place becomes a 5 in the fourth, so the result rounds like the true total.
    """
    total = merge_partial_sums(partial_sums)
    fraction = (floor(total["fraction"], 3) + ceil(total["fraction"], 3)) * Decimal(
        "0.5"
    )
    exact_total = total["whole"].try_cast("decimal(33,0)") + fraction.cast(
        "decimal(24,4)"
    )
    return when(
        count_if((col("magnitude") > 0) & partial_sums["whole"].isNotNull()) == 0,
        exact_total,
    )


def _approximate_total(partial_sums: Column) -> Column:
    """Sum up to 59 per-magnitude totals as doubles, in ascending order. Not accurate to the cent."""
    units = partial_sums["whole"].cast("double") + coalesce(
        partial_sums["fraction"].cast("double"), lit(0.0)
    )
    terms = sort_array(collect_list(units * F.pow(lit(10), "magnitude")))
    return when(size(terms) > 0, aggregate(terms, lit(0.0), lambda acc, x: acc + x))


def money_sum(partial_sums: Column) -> Column:
    """Return the sum across magnitude groups, rounded to cents, or null if there are no amounts."""
    return coalesce(
        F.round(_exact_total(partial_sums), 2).cast("double"),
        _approximate_total(partial_sums),
    )


def money_mean(partial_sums: Column, count: Column) -> Column:
    """Return the mean of `count` amounts across magnitude groups, rounded to cents."""
    exact_mean = rounded_quotient(_exact_total(partial_sums), count, 2).cast("double")
    return coalesce(
        exact_mean, F.round(try_divide(_approximate_total(partial_sums), count), 2)
    )
