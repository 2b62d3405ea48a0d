"""Queries for the unified view of historical and live data, and for stream health metrics."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.conversions import to_timestamp
from cardsift.operators import monitoring, unified
from cardsift.operators.layers import build_silver
from cardsift.queries import inputs
from cardsift.queries.inputs import NOW
from cardsift.sources.datasets import read_table

SESSION_VIEW = "vw_transactions_unified"

# Time window around the cutover from batch history to the live feed.
SEAM_START = datetime(2020, 6, 21, 12, 10, tzinfo=timezone.utc)
SEAM_END = datetime(2020, 6, 21, 12, 20, tzinfo=timezone.utc)


def _read_stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_transactions")


def _read_stream_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_errors")


def _load_unified_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the unified view's origin, ID and timestamps, making deduplication much cheaper."""
    common_columns = ["transaction_id", "transaction_ts"]
    history = inputs.silver(spark, data_dir, [*common_columns, "ingestion_timestamp"])
    columns = ["origin", *common_columns, "arrived_at"]
    return unified.unified_transactions(
        history, _read_stream_transactions(spark, data_dir), columns
    )


def unified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical and live transactions and register them as the temp view `SESSION_VIEW`.

    Live transactions are deduplicated to their first arrival and have no label yet.
    """
    inputs.load_unified_transactions(spark, data_dir).createOrReplaceTempView(
        SESSION_VIEW
    )
    return spark.table(SESSION_VIEW)


def origin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row count, time range and latest arrival per origin (batch or stream)."""
    return unified.origin_summary(_load_unified_timestamps(spark, data_dir))


def seam_slice(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SEAM_START,
    end: datetime = SEAM_END,
) -> DataFrame:
    """Return batch and stream transactions within a time range.

    The range defaults to the batch-to-stream cutover window.
    """
    bronze = inputs.bronze(spark, data_dir)
    live = _read_stream_transactions(spark, data_dir)
    transaction_ts = to_timestamp("trans_date_trans_time")
    history = build_silver(
        unified.prefilter_keys_in_range(bronze, "trans_num", transaction_ts, start, end)
    )
    live = unified.prefilter_keys_in_range(
        live, "transaction_id", live["transaction_ts"], start, end
    )
    return unified.time_slice(unified.unified_transactions(history, live), start, end)


def seam_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for a gap or overlap at the batch-to-stream cutover."""
    return unified.seam_continuity(_load_unified_timestamps(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stream table rows, distinct IDs and their unified view rows to verify deduplication."""
    live = _read_stream_transactions(spark, data_dir)
    return unified.duplicate_audit(live, unified.select_stream_transactions(live))


def stream_latency(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return mean and p95 latency over the last ten minutes.

    Latency is measured from publish time to processing time and grows when the stream lags.
    """
    return monitoring.latency(_read_stream_transactions(spark, data_dir), now)


def throughput_per_minute(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count stream events per minute over the last 30 minutes."""
    return monitoring.throughput_per_minute(
        _read_stream_transactions(spark, data_dir), now
    )


def stream_freshness(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report stream freshness: event counts for the last five minutes and the latest arrival."""
    return monitoring.freshness(
        _read_stream_transactions(spark, data_dir),
        _read_stream_errors(spark, data_dir),
        now,
    )


def errors_by_reason(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Summarize events rejected since the start of yesterday by error reason."""
    return monitoring.errors_by_reason(_read_stream_errors(spark, data_dir), now)


def latest_arrivals(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the ten latest live transactions from the last five minutes."""
    return monitoring.latest_arrivals(_read_stream_transactions(spark, data_dir), now)
