"""Live feed health metrics from the stream and error tables. The caller always supplies `now`."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_format,
    date_trunc,
    desc,
    lit,
    percentile_approx,
    to_date,
    when,
)

from cardsift import schemas
from cardsift.functions.clock import (
    days_before,
    processing_delay_ms,
    format_local_time,
    processed_within,
)
from cardsift.functions.exact import integer_mean
from cardsift.operators.ranking import top


def latency_aggregates() -> list[Column]:
    """Return aggregate expressions for the live event count and the mean and p95 latency."""
    return [
        F.count("*").alias("events"),
        integer_mean(processing_delay_ms(), 0).cast("long").alias("mean_delay_ms"),
        percentile_approx(processing_delay_ms(), 0.95, 1000).alias("p95_delay_ms"),
    ]


def latency(
    live: DataFrame, now: datetime, span: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Summarize the latency from publishing to processing for recent events."""
    return live.filter(processed_within(span, now)).agg(*latency_aggregates())


def throughput_per_minute(
    live: DataFrame, now: datetime, span: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Count recent events per minute, newest first. Minutes with no events are omitted."""
    minute_start = date_trunc("minute", "processed_at").alias("minute_start")
    by_minute = live.filter(processed_within(span, now)).groupBy(minute_start)
    return by_minute.agg(F.count("*").alias("events")).orderBy(desc("minute_start"))


def freshness(
    live: DataFrame,
    errors: DataFrame,
    now: datetime,
    span: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return recent valid and rejected event counts and the last valid arrival time, however old."""
    is_recent = processed_within(span, now)
    is_valid = col("valid")
    arrivals = live.selectExpr("processed_at", "true AS valid").unionByName(
        errors.filter(is_recent).selectExpr("processed_at", "false AS valid")
    )
    return arrivals.agg(
        count_if(is_valid & is_recent).alias("valid_recent"),
        count_if(~is_valid).alias("errors_recent"),
        F.max(when(is_valid, col("processed_at"))).alias("last_arrival"),
    )


def errors_by_reason(errors: DataFrame, now: datetime, days_back: int = 1) -> DataFrame:
    """Count rejected events by reason since `days_back` days ago, most frequent first.

    Each row includes an example payload, today's count and today's latest occurrence.
    """
    start_ts = lit(days_before(now, days_back)).cast("timestamp")
    is_today = to_date("processed_at") == days_before(now, 0)
    by_reason = errors.filter(col("processed_at") >= start_ts).groupBy("error_reason")
    return by_reason.agg(
        F.count("*").alias("events"),
        F.min("raw_payload").alias("example_payload"),
        count_if(is_today).alias("events_today"),
        F.max(when(is_today, col("processed_at"))).alias("last_today"),
    ).orderBy(desc("events"), "error_reason")


def latest_arrivals(
    live: DataFrame,
    now: datetime,
    count: int = 10,
    span: timedelta = timedelta(minutes=5),
    time_zone: str = "America/Sao_Paulo",
) -> DataFrame:
    """Return the latest live events with their local arrival time and their transaction time."""
    order = [desc("processed_at"), "message_id", *schemas.CANONICAL.names]
    return top(live.filter(processed_within(span, now)), count, order).select(
        "place",
        format_local_time("processed_at", "HH:mm:ss", time_zone).alias("arrived_text"),
        date_format("transaction_ts", "dd/MM/yyyy HH:mm").alias("purchase_text"),
        "category",
        F.round("amount", 2).alias("amount"),
        "merchant_name",
        "customer_state",
    )
