"""DuckDB reference SQL for the audits and data quality gates."""

from cardsift.queries import inputs_sql as sql
from cardsift.queries.inputs_sql import FRAUDS, IS_VALID, SILVER, count_where
from cardsift.queries.live_sql import REPLAYED_EVENTS
from cardsift.queries.serving_sql import validate_requests
from cardsift.queries.training_sql import AGE

_FAILED_RULES = ", ".join(
    f"if(coalesce({rule}, false), NULL, '{name}')"
    for name, rule in sql.BATCH_RULES.items()
)

SILVER_RULE_FAILURES = f"""
    WITH failures AS (
        SELECT unnest(failed) AS rule_name, list_count(failed) AS rules_failed
        FROM (SELECT [{_FAILED_RULES}] AS failed FROM ({sql.cast_bronze()})))
    SELECT rule_name, count(rules_failed) AS failing_rows,
        {count_where("rules_failed = 1")} AS sole_failures
    FROM (SELECT unnest({list(sql.BATCH_RULES)}) AS rule_name) LEFT JOIN failures USING (rule_name)
    GROUP BY 1"""

_PREVIEW_COLUMNS = f"""trans_date_trans_time, amt, merchant, source_file,
    {sql.parse_integer("row_id")} AS row_no"""

CLEANING_PREVIEW = f"""
    SELECT row_number() OVER (
            ORDER BY {sql.nulls_first("source_file, row_no, trans_date_trans_time, amt, merchant")}
        ) AS place,
        trans_date_trans_time, amt, merchant, transaction_ts, amount, merchant_name
    FROM ({sql.cast_records("bronze_transactions", _PREVIEW_COLUMNS)}) QUALIFY place <= 5"""

LINEAGE_SUMMARY = f"""
    SELECT source_file, count(*) AS row_count,
        min({sql.utc("ingestion_timestamp")}) AS first_loaded_at
    FROM bronze_transactions GROUP BY 1"""

LABEL_DOMAIN = """
    SELECT is_fraud AS raw_label, count(*) AS row_count FROM bronze_transactions GROUP BY 1"""

CLOCK_SKEW_AUDIT = f"""
    SELECT count(days) AS rows_compared, min(days) AS min_days, max(days) AS max_days,
        count(DISTINCT round(days, 6)) AS distinct_skews, favg(days) / 365.25 AS mean_years
    FROM (
        SELECT (epoch({sql.timestamp("trans_date_trans_time")}) - {sql.parse_integer("unix_time")})
            / 86400 AS days
        FROM bronze_transactions)"""

LOAD_RECONCILIATION = f"""
    SELECT source_file, bronze_rows, invalid_rows,
        bronze_rows - invalid_rows - coalesce(kept, 0) AS duplicate_rows,
        coalesce(kept, 0) AS kept_rows
    FROM (
        SELECT source_file, count(*) AS bronze_rows,
            {count_where(f"NOT {IS_VALID}")} AS invalid_rows
        FROM ({sql.cast_bronze()}) GROUP BY 1)
    LEFT JOIN (SELECT source_file, count(*) AS kept FROM ({SILVER}) GROUP BY 1)
        USING (source_file)"""

_HOLDOUT_REQUESTS = """(
    SELECT record_no AS request_id, json_object(
        'transaction_ts', trans_date_trans_time, 'customer_dob', dob, 'customer_lat', lat,
        'customer_long', long, 'merchant_lat', merch_lat, 'merchant_long', merch_long,
        'amount', amt, 'category', category, 'city_pop', city_pop)::VARCHAR AS body
    FROM holdout_transactions)"""

VALIDATOR_AGREEMENT = f"""
    SELECT batch_ok, error_reason IS NULL AS stream_ok, accepted AS scoring_ok, count(*) AS records,
        min(record_no) AS first_record_no
    FROM (
        SELECT record_no, {IS_VALID} AS batch_ok
        FROM ({sql.cast_records("holdout_transactions", f"record_no, {sql.LABEL}")}))
    JOIN ({REPLAYED_EVENTS}) USING (record_no)
    JOIN ({validate_requests(_HOLDOUT_REQUESTS)}) ON request_id = record_no
    GROUP BY 1, 2, 3"""

AGE_FORMULA_EQUIVALENCE = f"""
    WITH ages AS (
        SELECT {AGE} AS age, year(transaction_ts) - year(customer_dob) AS years,
            strftime(transaction_ts, '%m%d') < strftime(customer_dob, '%m%d') AS early
        FROM ({SILVER}))
    SELECT *, differing_rows = 0 AS equivalent
    FROM (
        SELECT 'text_birthday' AS formula, count(*) AS row_count,
            {count_where("years - early::INT <> age")} AS differing_rows
        FROM ages
        UNION ALL SELECT 'year_difference', count(*), {count_where("years <> age")} FROM ages)"""

ROW_COUNT_GATE = f"""
    SELECT *, observed_rows IS NOT DISTINCT FROM expected_rows AS passed
    FROM (
        SELECT file_path, {count_where("record_no <> 0")} AS observed_rows,
            max(declared_rows) FILTER (WHERE record_no = 0) AS expected_rows
        FROM csv_records GROUP BY 1)"""

SOURCE_LAYOUT_GATE = """
    SELECT *, history_files > 0 AND holdout_files > 0 AND history_bytes > holdout_bytes AS passed
    FROM (
        SELECT count(DISTINCT file_path) FILTER (WHERE history) AS history_files,
            coalesce(sum(size) FILTER (WHERE history), 0)::BIGINT AS history_bytes,
            count(DISTINCT file_path) FILTER (WHERE holdout) AS holdout_files,
            coalesce(sum(size) FILTER (WHERE holdout), 0)::BIGINT AS holdout_bytes
        FROM (
            SELECT file_path, strlen(record_text) + 1 AS size,
                file_path LIKE 'raw/train/%.csv' AS history,
                file_path LIKE 'holdout/%.csv' AS holdout
            FROM csv_records))"""

SILVER_QUALITY = f"""
    SELECT count(*) AS row_count, {FRAUDS} AS frauds,
        {sql.rounded(f"100 * {FRAUDS}", "count(*)", 3)} AS fraud_rate_pct,
        count(*) - count(DISTINCT transaction_id) AS duplicates,
        {count_where("starts_with(merchant_name, 'fraud_')")} AS leftover_prefixes,
        min(transaction_ts) AS first_ts, max(transaction_ts) AS last_ts
    FROM ({SILVER})"""

SILVER_GATE = f"""
    WITH quality AS ({SILVER_QUALITY})
    SELECT 'min_rows' AS check_name, row_count::VARCHAR AS observed, '1200000' AS expected,
        row_count > 1200000 AS passed
    FROM quality
    UNION ALL SELECT 'duplicates', duplicates::VARCHAR, '0', duplicates = 0 FROM quality
    UNION ALL
    SELECT 'leftover_prefixes', leftover_prefixes::VARCHAR, '0', leftover_prefixes = 0 FROM quality
    UNION ALL
    SELECT 'last_date', last_ts::DATE::VARCHAR, '2020-07-01',
        coalesce(last_ts < TIMESTAMP '2020-07-01', false)
    FROM quality"""

SCHEMA_GATE = f"""
    SELECT 'bronze' AS table_name,
        'transaction_ts,customer_dob,customer_lat,customer_long,merchant_lat,merchant_long,amount'
            AS missing_columns,
        'unix_time' AS forbidden_columns, false AS date_partitioned, count(*) AS row_count,
        false AS passed
    FROM bronze_transactions
    UNION ALL
    SELECT unnest(['silver', 'gold.ml_input']), '', '', true, count(*), true FROM ({SILVER})"""

ML_INPUT_SUMMARY = f"""
    SELECT * EXCLUDE (duplicates, leftover_prefixes), 0::BIGINT AS non_positive_amounts
    FROM ({SILVER_QUALITY})"""
