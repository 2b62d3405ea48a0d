"""Row indexes, running totals and top-N rows in a total order, without a single-partition sort.

Rows are range-partitioned by the sort key and processed per partition. Only one summary row per
partition is needed to compute the offsets between partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from cardsift.sources.scratch import materialize

Order = Sequence[str | Column]


def with_row_index(df: DataFrame, order: Order, name: str = "position") -> DataFrame:
    """Add a contiguous, zero-based row index. `order` must be a unique sort key."""
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range boundaries are sampled, so materialize to give both jobs the same partitioning.
    partitioned = materialize(
        partitioned.withColumns(
            {"range_no": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition, regardless of input size.
    stats = sorted(
        partitioned.groupBy("range_no").agg(F.min("serial"), count("*")).collect()
    )
    offsets = [0] * (stats[-1].range_no + 1 if stats else 1)
    rows_before = 0
    for partition_id, min_id, row_count in stats:
        offsets[partition_id] = rows_before - min_id
        rows_before += row_count
    position = expr(
        f"serial + array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    )
    return partitioned.withColumn(name, position).drop("range_no", "serial")


def with_running_totals(
    df: DataFrame, group_col: str, order: Order, totals: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add running and overall totals per `group_col`. `order` must be unique within each group.

    `totals` maps each input column to the output names for its running total and group total.
    """
    partitioned = df.repartitionByRange(group_col, *order).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_window = Window.partitionBy(group_col, "range_no").orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    subtotals = partitioned.groupBy(group_col, "range_no").agg(
        *(F.sum(c).alias(c) for c in totals)
    )
    offset_exprs, running_sums = {}, {}
    for column, (running_col, total_col) in totals.items():
        offset_exprs[running_col] = coalesce(
            F.sum(column).over(preceding_window), lit(0)
        )
        offset_exprs[total_col] = F.sum(column).over(group_window)
        running_sums[running_col] = col(running_col) + F.sum(column).over(
            running_window
        )
    offsets = subtotals.withColumns(offset_exprs).drop(*totals)
    return partitioned.join(offsets, [group_col, "range_no"]).withColumns(running_sums)


def top(df: DataFrame, n: int, order: Order) -> DataFrame:
    """Return the top `n` rows, with a one-based rank in `place`."""
    rank = row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(n).withColumn("place", rank)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, order: Order
) -> DataFrame:
    """Return the top `n` rows of each group, with a one-based rank in `place`.

    For `n` up to 1,000, Spark applies the limit in every task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_rows = df.withColumn("place", rank).filter(col("place") <= n)
    return top_rows.withColumn("place", col("place").cast("long"))
