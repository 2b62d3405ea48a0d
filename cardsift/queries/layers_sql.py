"""DuckDB reference SQL for the layer queries."""

from cardsift.queries import inputs_sql as sql
from cardsift.queries.inputs_sql import (
    FRAUDS,
    MODEL_INPUTS,
    SILVER,
    to_scaled_integer,
    rounded,
)

_HISTORY_RECORDS = sql.parse_csv_fields("csv_records", "raw/train/")
_FRAUD_RATE = rounded(f"100 * {FRAUDS}", "count(*)", 4)


def _money_aggregate_sql(amount: str, divisor: str = "1") -> str:
    return rounded(
        f"sum({to_scaled_integer(amount)})", f"{10**14}::HUGEINT * {divisor}", 2
    )


def _fraud_analytics_sql(silver_sql: str) -> str:
    fraud_amount = "if(is_fraud = 1, amount, NULL)"
    return f"""
    SELECT category, hour(transaction_ts) AS hour, customer_state, count(*) AS transactions,
        {FRAUDS} AS frauds, {_FRAUD_RATE} AS fraud_rate_pct, {_money_aggregate_sql("amount")} AS total_amount,
        coalesce({_money_aggregate_sql(fraud_amount)}, 0) AS fraud_amount,
        {_money_aggregate_sql("amount", "count(*)")} AS avg_ticket,
        {_money_aggregate_sql(fraud_amount, FRAUDS)} AS avg_ticket_fraud
    FROM ({silver_sql}) GROUP BY 1, 2, 3"""


PROVISION_TABLES = f"""
    SELECT 'silver.transactions' AS object_name, 'table' AS object_kind, count(*) AS row_count
    FROM ({SILVER})
    UNION ALL SELECT 'silver.transactions_stream', 'table', count(*) FROM stream_transactions
    UNION ALL SELECT 'silver.transactions_stream_errors', 'table', count(*) FROM stream_errors
    UNION ALL SELECT 'gold.vw_transactions_unified', 'view', count(*) FROM ({sql.UNIFIED})"""

CSV_TO_BRONZE = f"""
    SELECT {sql.NAMED_FIELDS},
        TIMESTAMP '2026-02-01 00:00:00' AS ingestion_timestamp, file_path AS source_file
    FROM ({_HISTORY_RECORDS}) WHERE well_quoted AND len(fields) = 23"""

CSV_REJECTED_RECORDS = f"""
    SELECT file_path AS source_file, if(well_quoted, 'wrong_field_count', 'bad_quoting') AS reason,
        count(*) AS records
    FROM ({_HISTORY_RECORDS}) WHERE NOT well_quoted OR len(fields) <> 23 GROUP BY 1, 2"""

CANONICAL_TYPES = f"SELECT * EXCLUDE (row_no) FROM ({sql.cast_bronze()})"

BRONZE_TO_SILVER = SILVER

GOLD_ML_INPUT = f"""
    SELECT transaction_id, {MODEL_INPUTS}, is_fraud,
        strftime(transaction_ts, '%Y-%m-%d %H:%M:%S') AS split_key
    FROM ({SILVER})"""

GOLD_FRAUD_ANALYTICS = _fraud_analytics_sql(SILVER)

BATCH_REFRESH = f"""
    WITH bronze AS ({CSV_TO_BRONZE}), silver AS ({sql.build_silver("bronze")})
    SELECT 'bronze' AS layer, count(*) AS row_count, count(*) AS transactions,
        NULL::BIGINT AS frauds
    FROM bronze
    UNION ALL SELECT 'silver', count(*), count(*), {FRAUDS} FROM silver
    UNION ALL SELECT 'gold.ml_input', count(*), count(*), {FRAUDS} FROM silver
    UNION ALL
    SELECT 'gold.fraud_analytics', count(*), coalesce(sum(transactions), 0)::BIGINT,
        coalesce(sum(frauds), 0)::BIGINT
    FROM ({_fraud_analytics_sql("FROM silver")})"""

SILVER_INCREMENTAL_MERGE = f"""
    WITH landed AS ({CSV_TO_BRONZE})
    SELECT * EXCLUDE (is_new)
    FROM (
        SELECT *, false AS is_new FROM ({SILVER})
        UNION ALL SELECT *, true FROM ({sql.build_silver("landed")}))
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY ingestion_timestamp, source_file, is_new) = 1"""

GOLD_INCREMENTAL_REFRESH = f"""
    SELECT *, sum(transactions) OVER (PARTITION BY category, hour)::BIGINT AS ml_input_rows
    FROM ({_fraud_analytics_sql(SILVER_INCREMENTAL_MERGE)})"""

NIGHT_VS_DAY = f"""
    SELECT if(hour(transaction_ts) BETWEEN 4 AND 21, 'day', 'night') AS period,
        count(*) AS transactions, {FRAUDS} AS frauds, {_FRAUD_RATE} AS fraud_rate_pct
    FROM ({SILVER}) GROUP BY 1"""

AMOUNT_BANDS = f"""
    SELECT CASE WHEN amount >= 1000 THEN 'from_1000' WHEN amount >= 500 THEN '500_to_1000'
            WHEN amount >= 200 THEN '200_to_500' WHEN amount >= 50 THEN '50_to_200'
            ELSE 'under_50' END AS band,
        count(*) AS transactions, {FRAUDS} AS frauds, {_FRAUD_RATE} AS fraud_rate_pct
    FROM ({SILVER}) GROUP BY 1"""

CLASS_PROFILE = f"""
    SELECT is_fraud, count(*) AS transactions, {_money_aggregate_sql("amount", "count(*)")} AS avg_amount,
        {rounded("sum(city_pop)", "count(city_pop)", 0)} AS avg_city_pop,
        {rounded("sum(hour(transaction_ts))", "count(*)", 2)} AS avg_hour
    FROM ({SILVER}) GROUP BY 1"""

CONTRACT_JSON_EXPORT = f"SELECT transaction_id, {MODEL_INPUTS} FROM ({SILVER})"

SELECT_BY_IDS = f"""{CONTRACT_JSON_EXPORT}
    WHERE transaction_id IN (SELECT transaction_id FROM review_ids)"""
