"""Union historical and live transactions, and report on the batch/stream boundary."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, expr

from cardsift import schemas
from cardsift.functions.clock import timestamp_literal
from cardsift.operators.analytics import time_range_aggregates
from cardsift.operators.keys import min_row_per_key, prefilter_by_keys
from cardsift.sources.scratch import materialize

# Deduplication order for live transactions: earliest processed first, other columns break ties.
ARRIVAL_ORDER = (
    "processed_at",
    "message_id",
    *schemas.CANONICAL.names[1:],
    "published_at",
)

COLUMNS = ("origin", *schemas.CANONICAL.names, "is_fraud", "arrived_at")

# Derived columns for each origin; all others pass through unchanged.
_BATCH_EXPRESSIONS = {"origin": "'batch'", "arrived_at": "ingestion_timestamp"}
_STREAM_EXPRESSIONS = {
    "origin": "'stream'",
    "arrived_at": "processed_at",
    "is_fraud": "bigint(NULL)",
}


def _build_select_exprs(
    derived: Mapping[str, str], columns: Sequence[str] = COLUMNS
) -> list[str]:
    return [f"{derived.get(name, name)} AS {name}" for name in columns]


def first_arrivals(
    live: DataFrame, columns: Sequence[str] = schemas.LIVE.names
) -> DataFrame:
    """Deduplicate live transactions across all time, keeping the first delivery of each."""
    return min_row_per_key(live, ["transaction_id"], ARRIVAL_ORDER, columns)


def select_stream_transactions(
    live: DataFrame, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Return deduplicated, unlabelled live transactions in the unified schema."""
    passthrough_cols = [name for name in columns if name not in _STREAM_EXPRESSIONS]
    deduplicated = first_arrivals(live, ["processed_at", *passthrough_cols])
    return deduplicated.selectExpr(*_build_select_exprs(_STREAM_EXPRESSIONS, columns))


def unified_transactions(
    silver: DataFrame, live: DataFrame, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Union batch and stream rows, tagged by `origin`. An id in both appears once per origin."""
    history = silver.selectExpr(*_build_select_exprs(_BATCH_EXPRESSIONS, columns))
    return history.unionByName(select_stream_transactions(live, columns))


def unified_view_sql(silver_table: str, live_table: str) -> str:
    """Build the view SQL equivalent to `unified_transactions` over two catalog tables."""
    return f"""
        SELECT {", ".join(_build_select_exprs(_BATCH_EXPRESSIONS))} FROM {silver_table}
        UNION ALL
        SELECT {", ".join(_build_select_exprs(_STREAM_EXPRESSIONS))} FROM (
            SELECT transaction_id, winner.* FROM (
                SELECT transaction_id, min(struct({", ".join(ARRIVAL_ORDER)})) AS winner
                FROM {live_table} GROUP BY transaction_id))"""


def origin_summary(unified: DataFrame) -> DataFrame:
    """Summarize the row count, time range and latest arrival of each origin."""
    summary = unified.groupBy("origin").agg(
        count("*").alias("transactions"),
        *time_range_aggregates(),
        F.max("arrived_at").alias("last_arrival"),
    )
    return summary.orderBy("origin")


def prefilter_keys_in_range(
    df: DataFrame, key: str, time_col: Column, start: datetime, end: datetime
) -> DataFrame:
    """Prefilter by the keys seen in a time range, keeping all their rows. Other keys may remain."""
    in_range = df.filter(
        time_col.between(timestamp_literal(start), timestamp_literal(end))
    )
    return prefilter_by_keys(df, key, in_range.select(key))


def time_slice(unified: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the transactions from `start` to `end` inclusive, ordered by timestamp."""
    in_range = unified.filter(
        col("transaction_ts").between(timestamp_literal(start), timestamp_literal(end))
    )
    return in_range.orderBy("transaction_ts", "origin", "transaction_id").select(
        "origin",
        "transaction_id",
        date_format("transaction_ts", "dd/MM/yyyy HH:mm:ss").alias("time_text"),
        "category",
        F.round("amount", 2).alias("amount"),
        "is_fraud",
    )


def seam_continuity(unified: DataFrame) -> DataFrame:
    """Report the gap from the last batch transaction to the next live one, and any overlap."""
    times = unified.groupBy("transaction_id").agg(
        expr("max(if(origin = 'batch', transaction_ts, NULL)) AS batch_ts"),
        expr("max(if(origin = 'stream', transaction_ts, NULL)) AS stream_ts"),
    )
    times = materialize(times.drop("transaction_id"))
    history_end = times.agg(F.max("batch_ts")).scalar()
    boundary_stats = times.withColumn("history_end", history_end).selectExpr(
        "max(batch_ts) AS last_batch_ts",
        "min(if(stream_ts > history_end, stream_ts, NULL)) AS next_stream_ts",
        "count_if(stream_ts <= history_end) AS overlapping_rows",
        "count_if(batch_ts IS NOT NULL AND stream_ts IS NOT NULL) AS shared_ids",
    )
    return boundary_stats.selectExpr(
        "last_batch_ts",
        "next_stream_ts",
        "(unix_micros(next_stream_ts) - unix_micros(last_batch_ts)) DIV 1000000 AS gap_seconds",
        "overlapping_rows",
        "shared_ids",
    )


def duplicate_audit(live: DataFrame, unified: DataFrame) -> DataFrame:
    """Count stored live rows, their distinct ids, and the live rows in the unified table."""
    id_counts = (
        live.groupBy("transaction_id").agg(count("*").alias("copies")).select("copies")
    )
    view_rows = unified.filter("origin = 'stream'").select("origin")
    return id_counts.unionByName(view_rows, allowMissingColumns=True).selectExpr(
        "coalesce(sum(copies), 0) AS stored_rows",
        "count(copies) AS distinct_ids",
        "count(origin) AS view_rows",
    )


def count_delivery_outcomes(live: DataFrame, errors: DataFrame) -> DataFrame:
    """Count stored messages by outcome: 'first_arrival', 'resend' or the error reason."""
    id_counts = live.groupBy("transaction_id").agg(count("*").alias("copies"))
    accepted = id_counts.selectExpr(
        "stack(2, 'first_arrival', 1L, 'resend', copies - 1) AS (outcome, n)"
    )
    outcomes = accepted.filter("n > 0").union(errors.selectExpr("error_reason", "1L"))
    return outcomes.groupBy("outcome").agg(F.sum("n").alias("messages"))
