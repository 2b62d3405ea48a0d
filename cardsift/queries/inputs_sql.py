"""Common DuckDB SQL fragments for the reference queries. Only names are shared with the Spark code.

All output timestamps are timezone-naive and represent UTC.
"""

from cardsift.schemas import SOURCE_COLUMNS

NOW = "TIMESTAMP '2026-03-16 12:00:00'"

CANONICAL = """transaction_id, card_id, transaction_ts, amount, category, merchant_name,
    customer_dob, customer_lat, customer_long, customer_state, city_pop, merchant_lat,
    merchant_long"""
MODEL_INPUTS = """transaction_ts, customer_dob, customer_lat, customer_long, merchant_lat,
    merchant_long, amount, category, city_pop"""


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


FRAUDS = count_where("is_fraud = 1")


def rounded(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL that divides two integers, rounding half away from zero to `digits` decimals."""
    n = f"({numerator})::HUGEINT"
    d = f"nullif(({denominator})::HUGEINT, 0)"
    scale = 10**digits
    return (
        f"(sign({n}) * ((2 * abs({n}) * {scale} + {d}) // (2 * {d})))::DOUBLE / {scale}"
    )


def to_scaled_integer(amount: str) -> str:
    """Return SQL that converts an amount to an exact integer in units of 10**-14."""
    return f"(({amount})::VARCHAR::DECIMAL(38, 14) * {10**14})::HUGEINT"


def round_to_cents(amount: str) -> str:
    return rounded(to_scaled_integer(amount), str(10**14), 2)


def number(expr: str) -> str:
    value = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    regex = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    return f"CASE WHEN regexp_full_match({expr}, {regex}) AND isfinite({value}) THEN {value} END"


def parse_integer(expr: str, fraction: str = "") -> str:
    return (
        rf"TRY_CAST(regexp_extract({expr}, '^ *([+-]?\d+){fraction} *$', 1) AS BIGINT)"
    )


def parse_timestamp(expr: str, regex: str, fmt: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{regex}') AND left({expr}, 4) <> '0000'
        THEN try_strptime({expr}, '{fmt}') END"""


def timestamp(expr: str) -> str:
    return parse_timestamp(
        expr, r"\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?", "%Y-%m-%d %H:%M:%S"
    )


def parse_iso_timestamp(expr: str) -> str:
    regex = (
        r"'^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(?::(\d\d)(?:\.(\d+))?)?"
        r"(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)?)?$'"
    )

    def extract(group: int, default: str) -> str:
        return f"coalesce(nullif(regexp_extract({expr}, {regex}, {group}), ''), '{default}')"

    local_ts = timestamp(
        f"({extract(1, '')} || ' ' || {extract(2, '00:00')} || ':' || {extract(3, '00')})"
    )
    offset = f"({extract(5, '+')} || '1')::INT * ({extract(6, '0')}::INT * 60 + {extract(7, '0')}::INT)"
    return f"({local_ts} + to_microseconds(rpad({extract(4, '0')}, 6, '0')::INT) - to_minutes({offset}))"


def cast_records(source: str, extra_columns: str) -> str:
    """Return SQL that casts source records to the canonical schema and appends `extra_columns`."""
    dob_expr = parse_timestamp("dob", r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d")
    return f"""
    SELECT trans_num AS transaction_id, cc_num AS card_id,
        {timestamp("trans_date_trans_time")} AS transaction_ts, {number("amt")} AS amount, category,
        regexp_replace(merchant, '^fraud_', '') AS merchant_name, ({dob_expr})::DATE AS customer_dob,
        {number("lat")} AS customer_lat, {number("long")} AS customer_long, state AS customer_state,
        {parse_integer("city_pop")} AS city_pop, {number("merch_lat")} AS merchant_lat,
        {number("merch_long")} AS merchant_long, {extra_columns}
    FROM {source}"""


LABEL = f"{parse_integer('is_fraud')} AS is_fraud"
BATCH_RULES = {
    "transaction_ts": "transaction_ts IS NOT NULL",
    "amount": "amount > 0",
    "customer_dob": "customer_dob < transaction_ts::DATE",
    "customer_lat": "customer_lat BETWEEN -90 AND 90",
    "customer_long": "customer_long BETWEEN -180 AND 180",
    "merchant_lat": "merchant_lat BETWEEN -90 AND 90",
    "merchant_long": "merchant_long BETWEEN -180 AND 180",
    "is_fraud": "is_fraud IN (0, 1)",
}
IS_VALID = f"coalesce({' AND '.join(BATCH_RULES.values())}, false)"


def cast_bronze(bronze_table: str = "bronze_transactions") -> str:
    lineage = f"{utc('ingestion_timestamp')} AS ingestion_timestamp, source_file"
    return cast_records(
        bronze_table, f"{LABEL}, {lineage}, {parse_integer('row_id')} AS row_no"
    )


def build_silver(bronze_table: str) -> str:
    return f"""
    SELECT * EXCLUDE (row_no) FROM ({cast_bronze(bronze_table)}) WHERE {IS_VALID}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY {nulls_first(f"ingestion_timestamp, source_file, row_no, {CANONICAL}, is_fraud")}
    ) = 1"""


def nulls_first(columns: str) -> str:
    return ", ".join(f"{name.strip()} NULLS FIRST" for name in columns.split(","))


def select_first_arrivals(live_sql: str) -> str:
    order_by = nulls_first(f"processed_at, message_id, {CANONICAL}, published_at")
    return f"""SELECT * FROM ({live_sql})
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {order_by}) = 1"""


def parse_csv_fields(table: str, path_prefix: str) -> str:
    """Return SQL that parses CSV data rows under `path_prefix` into `well_quoted` and `fields`."""
    field_regex = """(?:"(?:[^"]|"")*"|[^",\\n]*)"""
    return f"""
    SELECT file_path, record_no,
        regexp_full_match(record_text, '{field_regex}(,{field_regex})*') AS well_quoted,
        list_transform(
            regexp_extract_all(record_text || ',', '({field_regex}),', 1),
            lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM {table} WHERE starts_with(file_path, '{path_prefix}') AND record_no <> 0"""


NAMED_FIELDS = ", ".join(
    f'fields[{i}] AS "{name}"' for i, name in enumerate(SOURCE_COLUMNS, 1)
)


def parse_json_fields(source: str, keys: list[str]) -> str:
    """Return SQL that adds `is_object` and the last value of each key in the JSON `body` column."""
    fields = ", ".join(
        f"vals[-list_position(list_reverse(names), '{k}')] AS {k}" for k in keys
    )
    return f"""
    SELECT * EXCLUDE (doc, names, vals), doc IS NOT NULL AS is_object, {fields}
    FROM (
        SELECT *, json_keys(doc) AS names, json_extract_string(doc, '$.*') AS vals
        FROM (
            SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{{]') THEN body END
                AS doc
            FROM {source}))"""


SILVER = build_silver("bronze_transactions")
LIVE = f"""
    SELECT * REPLACE ({utc("transaction_ts")} AS transaction_ts,
        {utc("published_at")} AS published_at, {utc("processed_at")} AS processed_at)
    FROM stream_transactions"""
ERRORS = f"SELECT * REPLACE ({utc('processed_at')} AS processed_at) FROM stream_errors"
UNIFIED = f"""
    SELECT 'batch' AS origin, {CANONICAL}, is_fraud, ingestion_timestamp AS arrived_at
    FROM ({SILVER})
    UNION ALL
    SELECT 'stream', {CANONICAL}, NULL, processed_at FROM ({select_first_arrivals(LIVE)})"""

_DELAY = "date_sub('millisecond', published_at, processed_at)"
LATENCY_AGGREGATES = f"""count(*) AS events,
    ({rounded(f"sum({_DELAY})", "count(published_at)", 0)})::BIGINT AS mean_delay_ms,
    list({_DELAY} ORDER BY {_DELAY}) FILTER (WHERE published_at IS NOT NULL) AS delays"""
