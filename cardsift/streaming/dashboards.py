"""Streaming aggregations that maintain small monitoring tables.

No watermark is set, because late events must still be counted. State is one row per window, so it
grows with elapsed time rather than event volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from cardsift.operators import events, monitoring
from cardsift.session import setting
from cardsift.sources.lake import Table
from cardsift.sources.upsert import upsert
from cardsift.streaming.ingest import clean_with_metrics
from cardsift.streaming.runner import Run, start

# Partial aggregation runs before the shuffle, so little data reaches the state store at any volume.
STATE_PARTITIONS = 8


def start_counters(
    messages: DataFrame, totals_table: Table, run: Run
) -> StreamingQuery:
    """Maintain a single row with the running totals of valid and invalid events."""
    counts_df = clean_with_metrics(messages).agg(*events.verdict_counts())
    return start(
        counts_df, lambda batch_df, _: totals_table.replace(batch_df), run, "complete"
    )


def start_throughput(messages: DataFrame, table: Table, run: Run) -> StreamingQuery:
    """Maintain per-minute counts of valid and invalid events."""
    count_exprs = events.verdict_counts()
    return _start_window_aggregation(
        clean_with_metrics(messages), "1 minute", count_exprs, table, run
    )


def start_latency(messages: DataFrame, table: Table, run: Run) -> StreamingQuery:
    """Maintain the mean and p95 latency for each ten-minute window."""
    accepted_df = events.accepted_rows(clean_with_metrics(messages))
    return _start_window_aggregation(
        accepted_df, "10 minutes", monitoring.latency_aggregates(), table, run
    )


def _start_window_aggregation(
    df: DataFrame, window_duration: str, agg_exprs: list[Column], table: Table, run: Run
) -> StreamingQuery:
    key, *metric_cols = table.spec.schema.names
    windows_df = df.groupBy(window("processed_at", window_duration)).agg(*agg_exprs)
    windows_df = windows_df.select(col("window.start").alias(key), *metric_cols)

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        # The leading metrics are counts, which only increase, so the greatest row is the latest.
        upsert(table, batch_df, key, metric_cols, keep="greatest")

    with setting(
        df.sparkSession, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)
    ):
        return start(windows_df, upsert_batch, run, "update")
