"""DuckDB reference SQL for the live feed queries."""

from cardsift.queries import inputs_sql as sql
from cardsift.queries.inputs_sql import CANONICAL, ERRORS, LIVE, count_where, utc
from cardsift.schemas import EVENT_FIELDS


def _parse_events(source_sql: str) -> str:
    missing = ", ".join(
        f"if(coalesce({name}, '') = '', '{name}', NULL)" for name in EVENT_FIELDS
    )
    return f"""
    SELECT *, if(is_object, nullif(concat_ws(',', {missing}), ''), NULL) AS missing_fields
    FROM ({sql.parse_json_fields(f"({source_sql})", [*EVENT_FIELDS, "published_at"])})"""


def validate_events(source_sql: str, passthrough_columns: str) -> str:
    """Build SQL that parses `body`, returning canonical and passthrough columns and `error_reason`."""
    return f"""
    SELECT *, CASE
        WHEN NOT is_object THEN 'invalid_json'
        WHEN missing_fields IS NOT NULL THEN 'missing_field:' || missing_fields
        WHEN transaction_ts IS NULL THEN 'invalid_type:trans_date_trans_time'
        WHEN customer_dob IS NULL THEN 'invalid_type:dob'
        WHEN amount IS NULL THEN 'invalid_type:amt'
        WHEN customer_lat IS NULL THEN 'invalid_type:lat'
        WHEN customer_long IS NULL THEN 'invalid_type:long'
        WHEN city_pop IS NULL THEN 'invalid_type:city_pop'
        WHEN merchant_lat IS NULL THEN 'invalid_type:merch_lat'
        WHEN merchant_long IS NULL THEN 'invalid_type:merch_long'
        WHEN amount <= 0 THEN 'non_positive_amount'
        WHEN customer_dob >= transaction_ts::DATE THEN 'birth_not_before_transaction'
        WHEN customer_lat NOT BETWEEN -90 AND 90 THEN 'out_of_range:customer_lat'
        WHEN customer_long NOT BETWEEN -180 AND 180 THEN 'out_of_range:customer_long'
        WHEN merchant_lat NOT BETWEEN -90 AND 90 THEN 'out_of_range:merchant_lat'
        WHEN merchant_long NOT BETWEEN -180 AND 180 THEN 'out_of_range:merchant_long'
        END AS error_reason
    FROM ({sql.cast_records(f"({_parse_events(source_sql)})", f"is_object, missing_fields, {passthrough_columns}")})"""


def replay_body(**overrides: str) -> str:
    """Build the SQL expression for a replayed holdout record's JSON payload."""
    values = {name: f"coalesce({name}, '')" for name in EVENT_FIELDS} | overrides
    pairs = ", ".join(f"'{name}', {value}" for name, value in values.items())
    return f"json_object({pairs}, 'published_at', '2026-03-17T00:00:00.000+00:00')::VARCHAR"


_MESSAGES = f"""SELECT message_id, {utc("received_at")} AS received_at, try(decode(data)) AS body
    FROM broker_messages"""
_VALIDATED_EVENTS = validate_events(
    _MESSAGES,
    f"{sql.parse_iso_timestamp('published_at')} AS published_at, received_at AS processed_at, message_id",
)
_VALIDATION_COUNTS = f"""{count_where("error_reason IS NULL")} AS valid_events,
    count(error_reason) AS invalid_events"""
_NUMBERED_HOLDOUT = """SELECT *, row_number() OVER (ORDER BY record_no) - 1 AS position
    FROM holdout_transactions"""

EVENT_PARSE = f"SELECT * EXCLUDE (body) FROM ({_parse_events(_MESSAGES)})"

EVENT_VALIDATE = f"""
    SELECT message_id, processed_at AS received_at, error_reason IS NULL AS accepted, error_reason
    FROM ({_VALIDATED_EVENTS})"""

STREAM_INGEST = f"""
    SELECT {CANONICAL}, published_at, processed_at, message_id
    FROM ({_VALIDATED_EVENTS}) WHERE error_reason IS NULL"""

# Both rejection queries omit the raw payload, which cannot be reproduced in SQL.
REJECTED_DELIVERIES = f"""
    SELECT processed_at, error_reason, message_id FROM ({_VALIDATED_EVENTS}) WHERE error_reason IS NOT NULL"""
SINK_REJECTED_ROWS = f"""
    SELECT processed_at, 'sink_rejected:date_out_of_range' AS error_reason, transaction_id,
        message_id
    FROM ({STREAM_INGEST})
    WHERE transaction_ts::DATE - processed_at::DATE NOT BETWEEN -3650 AND 366"""

# All latencies per ten-minute window, used to validate the approximate percentile.
DELAYS_PER_WINDOW = f"""
    SELECT time_bucket(INTERVAL 10 MINUTES, processed_at) AS window_start, {sql.LATENCY_AGGREGATES}
    FROM ({STREAM_INGEST}) GROUP BY 1"""

STREAM_RESTART = f"""
    SELECT table_name, partition_date, count(*) AS row_count,
        count(DISTINCT message_id) AS message_count
    FROM (
        SELECT 'valid' AS table_name, transaction_ts::DATE AS partition_date, message_id
        FROM ({LIVE})
        UNION ALL SELECT 'errors', processed_at::DATE, message_id FROM ({ERRORS})
        UNION ALL
        SELECT if(error_reason IS NULL, 'valid', 'errors'),
            if(error_reason IS NULL, transaction_ts, processed_at)::DATE, message_id
        FROM ({_VALIDATED_EVENTS}))
    GROUP BY 1, 2"""

STREAM_DEDUP = f"""
    WITH RECURSIVE sends AS (
        SELECT message_id, attributes.transaction_id AS transaction_id,
            {utc("publish_time")} AS publish_time, {utc("received_at")} AS received_at,
            coalesce('id ' || nullif(attributes.transaction_id, ''), 'message ' || message_id)
                AS grp
        FROM broker_messages),
    kept AS (
        (SELECT DISTINCT ON (grp) * FROM sends ORDER BY publish_time, message_id, received_at)
        UNION ALL
        (SELECT DISTINCT ON (s.grp) s.*
        FROM kept k JOIN sends s
            ON s.grp = k.grp AND s.publish_time > k.publish_time + INTERVAL 10 MINUTES
        ORDER BY s.publish_time, s.message_id, s.received_at))
    SELECT * EXCLUDE (grp) FROM kept"""

STREAM_FIRST_ARRIVAL_MERGE = sql.select_first_arrivals(
    f"{LIVE} UNION ALL {STREAM_INGEST}"
)

CLEANING_COUNTERS = f"SELECT {_VALIDATION_COUNTS} FROM ({_VALIDATED_EVENTS})"

STREAM_THROUGHPUT_WINDOWS = f"""
    SELECT date_trunc('minute', processed_at) AS minute_start, {_VALIDATION_COUNTS}
    FROM ({_VALIDATED_EVENTS}) GROUP BY 1"""

ERROR_RETENTION = (
    f"SELECT * FROM ({ERRORS}) WHERE processed_at::DATE >= {sql.NOW}::DATE - 30"
)

ORDER_AUDIT = f"""
    SELECT count(*) AS records, {count_where("coalesce(time_text, '') < previous")} AS out_of_order,
        first(time_text ORDER BY record_no) AS first_time,
        last(time_text ORDER BY record_no) AS last_time
    FROM (
        SELECT record_no, trans_date_trans_time AS time_text,
            lag(trans_date_trans_time) OVER (ORDER BY record_no) AS previous
        FROM holdout_transactions)"""

REPLAY_SLICES = f"""
    SELECT min(position) AS start_position, count(*) AS records,
        min(position) + count(*) AS resume_position, min(record_no) AS first_record_no,
        max(record_no) AS last_record_no,
        first(trans_date_trans_time ORDER BY position) AS first_time,
        last(trans_date_trans_time ORDER BY position) AS last_time
    FROM ({_NUMBERED_HOLDOUT}) GROUP BY position // 200"""

_CORRUPTED_BODY = replay_body(
    trans_num="'test-invalid-' || fault_no",
    amt="CASE fault_no % 6 WHEN 0 THEN '-12.50' WHEN 3 THEN NULL ELSE amt END",
    trans_date_trans_time="if(fault_no % 6 = 1, '2020-13-45 25:61:00', trans_date_trans_time)",
    lat="if(fault_no % 6 = 2, '123.45', lat)",
    dob="if(fault_no % 6 = 4, '2030-01-01', dob)",
)
_CORRUPTED = f"""
    SELECT fault_no, record_no, if(fault_no % 6 = 5, '{{"amt":', {_CORRUPTED_BODY}) AS body,
        ['non_positive_amount', 'invalid_type:trans_date_trans_time', 'out_of_range:customer_lat',
            'missing_field:amt', 'birth_not_before_transaction', 'invalid_json'][fault_no % 6 + 1]
            AS expected_reason
    FROM (
        SELECT *, position // 25 AS fault_no FROM ({_NUMBERED_HOLDOUT}) WHERE position % 25 = 24)"""

FAULT_DRILL = f"""
    SELECT fault_no, record_no, 'test-invalid-' || fault_no AS transaction_id, expected_reason,
        error_reason AS actual_reason, error_reason IS NOT DISTINCT FROM expected_reason AS matched
    FROM ({validate_events(_CORRUPTED, "fault_no, record_no, expected_reason")})"""

REPLAYED_EVENTS = validate_events(
    f"SELECT record_no, {replay_body()} AS body FROM holdout_transactions", "record_no"
)

HOLDOUT_REPLAY = f"""
    SELECT record_no, coalesce(trans_num, '') AS transaction_id, 'replay' AS source,
        {replay_body()} AS body
    FROM holdout_transactions"""

HOLDOUT_FILE_REPLAY = f"""
    SELECT position, file_path AS source_file, coalesce(trans_num, '') AS transaction_id,
        if(position >= third AND position < 2 * third, {replay_body()},
            regexp_replace({replay_body()}, 'T00(:00:00.000.00:00"}})$', 'T01\\1')) AS body,
        coalesce(coalesce(trans_date_trans_time, '') < previous, false) AS out_of_order
    FROM (
        SELECT file_path, {sql.NAMED_FIELDS}, row_number() OVER in_order - 1 AS position,
            lag(fields[2]) OVER in_order AS previous, count(*) OVER () // 3 AS third
        FROM ({sql.parse_csv_fields("damaged_csv_records", "holdout/")})
        WHERE well_quoted AND len(fields) = 23
        WINDOW in_order AS (ORDER BY file_path, record_no))"""

REPLAY_RECONCILIATION = f"""
    SELECT coalesce(error_reason, if(copy_no = 1, 'first_arrival', 'resend')) AS outcome,
        count(*) AS messages
    FROM (
        SELECT error_reason,
            row_number() OVER (PARTITION BY error_reason, transaction_id) AS copy_no
        FROM ({REPLAYED_EVENTS}))
    GROUP BY 1"""
