"""Per-key deduplication, joins and filters that tolerate data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from cardsift.sources.scratch import materialize

SALTS = 1024
# Maximum number of 8-byte key hashes to broadcast.
MAX_BROADCAST_KEYS = 2_000_000


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the minimum row per key, sorted by `order` with nulls first.

    Uses an aggregate instead of a window, so partial aggregation reduces each key to one row per
    task before the shuffle. All `columns` must be in `keys` or `order`.
    """
    return _select_extreme_per_key(F.min, rows, keys, order, columns)


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the maximum row per key. See `min_row_per_key`."""
    return _select_extreme_per_key(F.max, rows, keys, order, columns)


def _select_extreme_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    # Sort columns after the last requested one cannot affect the result, so they are not shuffled.
    sort_cols = order[
        : 1 + max((order.index(c) for c in columns if c not in keys), default=0)
    ]
    deduplicated = rows.groupBy(*keys).agg(agg_func(struct(*sort_cols)).alias("winner"))
    return deduplicated.selectExpr(
        *(c if c in keys else f"winner.{c}" for c in columns)
    )


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left join potentially skewed `rows` to a lookup table of any size with unique join keys.

    Each key's rows are split into up to `SALTS` salt buckets by the hash of `salt_by`. A lookup row
    is replicated only for the salts that occur with its key, avoiding extra copies for rare keys.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(SALTS)))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")


def prefilter_by_keys(rows: DataFrame, key: str, filter_keys: DataFrame) -> DataFrame:
    """Prefilter `rows` with a broadcast semi join on hashes of the single-column `filter_keys`.

    This is only an optimization and never shuffles `rows`. Hash collisions may leave unmatched
    rows, and filtering is skipped if there are too many keys to broadcast.
    """
    key_hashes = materialize(
        filter_keys.select(xxhash64(*filter_keys.columns).alias("key_hash")).distinct()
    )
    if key_hashes.count() > MAX_BROADCAST_KEYS:
        return rows
    return rows.join(
        broadcast(key_hashes), xxhash64(key) == col("key_hash"), "left_semi"
    )
