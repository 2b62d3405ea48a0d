"""Temporal splits, so that models are always evaluated on data later than their training set."""

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    percentile_approx,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_date,
    unix_micros,
    unix_seconds,
    when,
)

from cardsift.operators.ranking import top_per_group, with_row_index

EVAL_SHARE = Fraction(1, 5)
SAMPLE_PER_CLASS = 25
# Up to this position within a day, a per-task top-N is cheaper than ranking the whole day.
MAX_TOP_POSITION = 10_000


class Timeline:
    """Exact order statistics of transactions by timestamp, then id, without a global sort.

    Daily counts (only one row per date) identify the day that contains a position, and only that
    day is ranked. The input is scanned more than once, so it should come from a stored table.
    """

    def __init__(self, rows: DataFrame):
        self._keys = rows.select("transaction_ts", "transaction_id")
        self._days = sorted(
            self._keys.groupBy(to_date("transaction_ts")).count().collect()
        )
        self.size = sum(count for _, count in self._days)

    def key_at(self, position: int) -> tuple[Column, Column]:
        """Return timestamp and id literals for a zero-based position, or nulls if out of range."""
        for day, count in self._days:
            if 0 <= position < count:
                return self._key_within(day, position)
            position -= count
        return lit(None).cast("timestamp"), lit(None).cast("string")

    def _key_within(self, day: date, position: int) -> tuple[Column, Column]:
        day_start = f"TIMESTAMP'{day}'"
        keys = self._keys.filter(
            f"transaction_ts >= {day_start} AND transaction_ts < {day_start} + INTERVAL 1 DAY"
        )
        if position <= MAX_TOP_POSITION:
            target = keys.orderBy(*keys.columns).limit(position + 1).offset(position)
        else:
            target = with_row_index(keys, keys.columns).filter(
                col("position") == position
            )
        micros, key = target.select(
            unix_micros("transaction_ts"), "transaction_id"
        ).first()
        return timestamp_micros(lit(micros)), lit(key).cast("string")


def temporal_split(rows: DataFrame, eval_fraction: Fraction = EVAL_SHARE) -> DataFrame:
    """Add `split`: 'eval' for exactly the latest fraction of rows (rounded up), else 'train'."""
    timeline = Timeline(rows)
    cutoff_ts, cutoff_id = timeline.key_at(
        math.floor(timeline.size * (1 - eval_fraction))
    )
    first_eval = struct(
        cutoff_ts.alias("transaction_ts"), cutoff_id.alias("transaction_id")
    )
    is_eval = struct("transaction_ts", "transaction_id") >= first_eval
    return rows.withColumn("split", when(is_eval, "eval").otherwise("train"))


def validation_window(
    rows: DataFrame, eval_fraction: Fraction = EVAL_SHARE
) -> DataFrame:
    """Return rows at or after the exact cutoff for the latest `eval_fraction`, including ties."""
    timeline = Timeline(rows)
    cutoff, _ = timeline.key_at(
        max(math.ceil(timeline.size * (1 - eval_fraction)) - 1, 0)
    )
    return rows.filter(col("transaction_ts") >= cutoff)


def approximate_cutoff(
    rows: DataFrame, eval_fraction: Fraction = EVAL_SHARE
) -> DataFrame:
    """Estimate the evaluation cutoff timestamp in one pass, to within 0.01% of the rows."""
    cutoff = percentile_approx("transaction_ts", float(1 - eval_fraction), 10_000)
    return rows.agg(F.count("*").alias("row_count"), cutoff.alias("cutoff_ts"))


def class_weights(train: DataFrame) -> DataFrame:
    """Compute balanced class weights, giving each class half of the total weight."""
    counts = train.selectExpr("count(*) AS total", "count_if(is_fraud = 1) AS frauds")
    class_counts = counts.selectExpr(
        "total", "stack(2, 0L, total - frauds, 1L, frauds) AS (is_fraud, class_rows)"
    )
    return class_counts.filter("class_rows > 0").selectExpr(
        "is_fraud", "class_rows", "total / (2 * class_rows) AS weight"
    )


def balanced_sample(rows: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Sample the same number of rows per label, deterministically by transaction id hash."""
    candidates = rows.filter("transaction_id IS NOT NULL")
    order = [md5("transaction_id"), "transaction_id"]
    return top_per_group(candidates, ["is_fraud"], per_class, order)


def split_into_loads(rows: DataFrame, time_col: str, num_loads: int) -> list[DataFrame]:
    """Split rows by `time_col` into `num_loads` similarly sized loads, each row in exactly one."""
    if num_loads == 1:
        return [rows]
    quantiles = [index / num_loads for index in range(1, num_loads)]
    seconds = rows.agg(
        percentile_approx(unix_seconds(time_col), quantiles, 100)
    ).first()[0]
    bounds = [
        timestamp_seconds(lit(second)) for second in seconds or [0] * len(quantiles)
    ]
    ts = col(time_col)
    first = rows.filter(ts.isNull() | (ts < bounds[0]))
    middle = [
        rows.filter((ts >= low) & (ts < high)) for low, high in zip(bounds, bounds[1:])
    ]
    return [first, *middle, rows.filter(ts >= bounds[-1])]
