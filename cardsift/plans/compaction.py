"""Maintain append-only tables: compact each date partition into one load and expire old errors."""

from collections.abc import Callable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, count_distinct, expr, lit

from cardsift.plans import upkeep
from cardsift.sources import tables
from cardsift.sources.lake import Lake, Table
from cardsift.sources.scratch import materialize, temporary_folder
from cardsift.sources.tables import LOAD_ID


def list_stream_tables(lake: Lake) -> list[Table]:
    """List the existing date-partitioned tables that the streaming job appends to."""
    specs = (
        tables.LIVE,
        tables.ERRORS,
        tables.FIRST_SENDS,
        tables.SCORED_LIVE,
        tables.BATCH_COUNTS,
    )
    return [lake.table(spec) for spec in specs if lake.folder_of(spec).exists()]


def compact_stream_tables(
    lake: Lake,
    now: datetime,
    error_retention_days: int = upkeep.ERROR_RETENTION_DAYS,
    before_commit: Callable[[Table], None] = lambda table: None,
) -> DataFrame:
    """Expire old errors, compact the stream tables, and report row and load counts per date.

    Streams may write concurrently, but only one compaction job may run at a time. It is safe to
    interrupt and rerun: for each date, readers see either the original loads or the compacted one.
    `before_commit` is called with each table once its compacted load is written but not yet visible.
    """
    upkeep.expire_errors(lake, now, error_retention_days)
    reports = []
    for table in list_stream_tables(lake):
        counts_before = materialize(_count_rows_and_loads(table, "before"))
        _compact_table(lake, table, before_commit)
        report = counts_before.join(
            _count_rows_and_loads(table, "after"), "partition_date", "full"
        )
        reports.append(report.select(lit(table.spec.name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports).orderBy(
        "table_name", "partition_date"
    )


def _count_rows_and_loads(table: Table, suffix: str) -> DataFrame:
    by_date = table.with_partitions().groupBy(
        col(table.spec.day.name).alias("partition_date")
    )
    return by_date.agg(
        count("*").alias(f"rows_{suffix}"),
        count_distinct(LOAD_ID).alias(f"loads_{suffix}"),
    )


def _find_fragmented_partitions(table: Table) -> dict[date, list[str]]:
    """Map each partition date that has multiple loads to its load ids."""
    by_date = (
        table.partitions().filter(table.loads.visible()).groupBy(table.spec.day.name)
    )
    return dict(
        by_date.agg(collect_list(LOAD_ID).alias("loads"))
        .filter("size(loads) > 1")
        .collect()
    )


def _compact_table(
    lake: Lake, table: Table, before_commit: Callable[[Table], None]
) -> None:
    if fragmented := _find_fragmented_partitions(table):
        compaction = table.loads.plan_fold(
            fragmented, set().union(*fragmented.values())
        )
        # A stream in another process may have completed these loads since the last catalog sync.
        lake.spark.catalog.recoverPartitions(table.name)
        with temporary_folder(lake.spark) as folder:
            df = table.read(table.on_days(fragmented) & expr(compaction.covers()))
            table.write_load(materialize(df, folder), compaction.load_id)
        before_commit(table)
        table.loads.commit(compaction)
    # The stored view must reflect the compaction before superseded partitions are dropped.
    upkeep.provision(lake)
    table.drop_hidden()
