"""DuckDB reference SQL for the monitoring queries."""

from cardsift.queries import inputs_sql as sql
from cardsift.queries.inputs_sql import ERRORS, LIVE, NOW, UNIFIED, count_where


def _recent(source_sql: str, minutes: int) -> str:
    return f"({source_sql}) WHERE processed_at >= {NOW} - INTERVAL {minutes} MINUTES"


UNIFIED_TRANSACTIONS = UNIFIED

ORIGIN_SUMMARY = f"""
    SELECT origin, count(*) AS transactions, min(transaction_ts) AS first_ts,
        max(transaction_ts) AS last_ts, max(arrived_at) AS last_arrival
    FROM ({UNIFIED}) GROUP BY 1"""

SEAM_SLICE = f"""
    SELECT origin, transaction_id, strftime(transaction_ts, '%d/%m/%Y %H:%M:%S') AS time_text,
        category, {sql.round_to_cents("amount")} AS amount, is_fraud
    FROM ({UNIFIED})
    WHERE transaction_ts BETWEEN '2020-06-21 12:10:00' AND '2020-06-21 12:20:00'"""

SEAM_CONTINUITY = f"""
    WITH unified AS (
        SELECT *, max(transaction_ts) FILTER (WHERE origin = 'batch') OVER () AS history_end,
            count(transaction_id) OVER (PARTITION BY transaction_id) AS origins
        FROM ({UNIFIED}))
    SELECT max(history_end) AS last_batch_ts,
        min(transaction_ts) FILTER (WHERE transaction_ts > history_end) AS next_stream_ts,
        date_sub('second', last_batch_ts, next_stream_ts) AS gap_seconds,
        {count_where("origin = 'stream' AND transaction_ts <= history_end")} AS overlapping_rows,
        {count_where("origin = 'stream' AND origins = 2")} AS shared_ids
    FROM unified"""

DUPLICATE_AUDIT = f"""
    SELECT count(*) AS stored_rows, count(DISTINCT transaction_id) AS distinct_ids,
        (SELECT count(*) FROM ({sql.select_first_arrivals(LIVE)})) AS view_rows
    FROM stream_transactions"""

# All recent latencies, used to validate the approximate percentile.
RECENT_DELAYS = f"SELECT {sql.LATENCY_AGGREGATES} FROM {_recent(LIVE, 10)}"

THROUGHPUT_PER_MINUTE = f"""
    SELECT date_trunc('minute', processed_at) AS minute_start, count(*) AS events
    FROM {_recent(LIVE, 30)} GROUP BY 1"""

STREAM_FRESHNESS = f"""
    SELECT (SELECT count(*) FROM {_recent(LIVE, 5)}) AS valid_recent,
        (SELECT count(*) FROM {_recent(ERRORS, 5)}) AS errors_recent,
        (SELECT max(processed_at) FROM ({LIVE})) AS last_arrival"""

ERRORS_BY_REASON = f"""
    SELECT error_reason, count(*) AS events, min(raw_payload) AS example_payload,
        {count_where(f"processed_at::DATE = {NOW}::DATE")} AS events_today,
        max(processed_at) FILTER (WHERE processed_at::DATE = {NOW}::DATE) AS last_today
    FROM ({ERRORS}) WHERE processed_at::DATE >= {NOW}::DATE - 1 GROUP BY 1"""

LATEST_ARRIVALS = f"""
    SELECT row_number() OVER (
            ORDER BY processed_at DESC, {sql.nulls_first(f"message_id, {sql.CANONICAL}")}) AS place,
        strftime(processed_at - INTERVAL 3 HOURS, '%H:%M:%S') AS arrived_text,
        strftime(transaction_ts, '%d/%m/%Y %H:%M') AS purchase_text, category,
        {sql.round_to_cents("amount")} AS amount, merchant_name, customer_state
    FROM {_recent(LIVE, 5)} QUALIFY place <= 10"""
