"""Explicit schemas for every file, message and table. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named columns."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def texts(*names: str) -> StructType:
    """Build a schema of string columns."""
    return build_schema(**dict.fromkeys(names, TEXT))


# Source CSV columns, in file order.
SOURCE_COLUMNS = (
    "row_id",
    "trans_date_trans_time",
    "cc_num",
    "merchant",
    "category",
    "amt",
    "first",
    "last",
    "gender",
    "street",
    "city",
    "state",
    "zip",
    "lat",
    "long",
    "city_pop",
    "job",
    "dob",
    "trans_num",
    "unix_time",
    "merch_lat",
    "merch_long",
    "is_fraud",
)

# Source fields required in a streaming event, in the order they are sent and reported.
EVENT_FIELDS = (
    "trans_num",
    "trans_date_trans_time",
    "cc_num",
    "merchant",
    "category",
    "amt",
    "lat",
    "long",
    "state",
    "city_pop",
    "dob",
    "merch_lat",
    "merch_long",
)

# The only transaction columns that a model may use.
MODEL_INPUTS = (
    "transaction_ts",
    "customer_dob",
    "customer_lat",
    "customer_long",
    "merchant_lat",
    "merchant_long",
    "amount",
    "category",
    "city_pop",
)

SOURCE = texts(*SOURCE_COLUMNS)
LINEAGE = build_schema(ingestion_timestamp=TIME, source_file=TEXT)
BRONZE = build_schema(SOURCE, LINEAGE)
CSV_RECORDS = build_schema(
    file_path=TEXT, record_no=LONG, record_text=TEXT, declared_rows=LONG
)
CSV_REJECTS = build_schema(
    texts("reason", "record_text"), build_schema(lines=LONG), LINEAGE
)
HOLDOUT = build_schema(build_schema(record_no=LONG), SOURCE)

CANONICAL = build_schema(
    transaction_id=TEXT,
    card_id=TEXT,
    transaction_ts=TIME,
    amount=DOUBLE,
    category=TEXT,
    merchant_name=TEXT,
    customer_dob=DATE,
    customer_lat=DOUBLE,
    customer_long=DOUBLE,
    customer_state=TEXT,
    city_pop=LONG,
    merchant_lat=DOUBLE,
    merchant_long=DOUBLE,
)
SILVER = build_schema(CANONICAL, build_schema(is_fraud=LONG), LINEAGE)
SCORING_INPUT = select_fields(CANONICAL, "transaction_id", *MODEL_INPUTS)
ML_INPUT = build_schema(SCORING_INPUT, is_fraud=LONG, split_key=TEXT)
FRAUD_ANALYTICS = build_schema(
    category=TEXT,
    hour=LONG,
    customer_state=TEXT,
    transactions=LONG,
    frauds=LONG,
    fraud_rate_pct=DOUBLE,
    total_amount=DOUBLE,
    fraud_amount=DOUBLE,
    avg_ticket=DOUBLE,
    avg_ticket_fraud=DOUBLE,
)
MONEY_PARTS = build_schema(whole=DecimalType(38, 0), fraction=DecimalType(38, 18))
DAILY_FRAUD_TOTALS = build_schema(
    build_schema(transaction_date=DATE),
    select_fields(FRAUD_ANALYTICS, "category", "hour", "customer_state"),
    magnitude=LONG,
    transactions=LONG,
    frauds=LONG,
    amounts=MONEY_PARTS,
    fraud_amounts=MONEY_PARTS,
)
GATE_CHECKS = build_schema(gate=TEXT, passed=BOOLEAN, details=TEXT)

ENVELOPE = build_schema(
    message_id=TEXT,
    data=BinaryType(),
    attributes=texts("transaction_id", "source"),
    publish_time=TIME,
    received_at=TIME,
)
LIVE = build_schema(CANONICAL, published_at=TIME, processed_at=TIME, message_id=TEXT)
SCORED_LIVE = build_schema(LIVE, fraud_score=DOUBLE, decision=TEXT, model_version=LONG)
ERRORS = build_schema(
    processed_at=TIME,
    error_reason=TEXT,
    transaction_id=TEXT,
    raw_payload=TEXT,
    message_id=TEXT,
)
EVENT_COUNTS = build_schema(valid_events=LONG, invalid_events=LONG)
BATCH_COUNTS = build_schema(build_schema(batch=TEXT, processed_at=TIME), EVENT_COUNTS)
THROUGHPUT_WINDOWS = build_schema(build_schema(minute_start=TIME), EVENT_COUNTS)
LATENCY_WINDOWS = build_schema(
    window_start=TIME, events=LONG, mean_delay_ms=LONG, p95_delay_ms=LONG
)

REVIEW_IDS = build_schema(transaction_id=TEXT, requested_at=TIME)
LABELS = build_schema(transaction_id=TEXT, is_fraud=LONG, labelled_at=TIME)
VOCABULARY = build_schema(category=TEXT, category_index=LONG)
HOLDOUT_SCORES = build_schema(
    record_no=LONG, transaction_id=TEXT, is_fraud=LONG, fraud_score=DOUBLE
)
REQUESTS = build_schema(request_id=LONG, received_at=TIME, body=TEXT)
REPLIES = build_schema(
    request_id=LONG,
    transaction_id=TEXT,
    status=TEXT,
    violations=TEXT,
    fraud_score=DOUBLE,
    model_version=LONG,
)
SCORE_LOG = build_schema(
    reply_id=LONG,
    transaction_id=TEXT,
    model_name=TEXT,
    backend=TEXT,
    class_probs=ArrayType(build_schema(label=TEXT, prob=DOUBLE)),
    scored_at=TIME,
)
MODEL_FEATURES = build_schema(
    f_amount=DOUBLE,
    f_log_amount=DOUBLE,
    f_category=TEXT,
    f_hour=LONG,
    f_day_of_week=LONG,
    f_is_night=BOOLEAN,
    f_age=LONG,
    f_distance_km=DOUBLE,
    f_city_pop=LONG,
)


def with_string_fields(schema: StructType, *names: str) -> StructType:
    """Return a copy of the schema with the named columns typed as strings."""
    return build_schema(
        **{f.name: TEXT if f.name in names else f.dataType for f in schema}
    )


FEATURE_LOG = build_schema(
    build_schema(transaction_id=TEXT, logged_at=TIME),
    with_string_fields(MODEL_FEATURES, "f_is_night"),
)
