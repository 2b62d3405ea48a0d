"""Parsing and validation of live messages. All steps are stateless, for batch or streaming use."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    isnotnull,
    left,
    lit,
    struct,
    to_json,
    when,
)

from cardsift import schemas
from cardsift.functions import rules
from cardsift.functions.conversions import canonical_columns, to_iso_timestamp
from cardsift.operators.payloads import parse_json_fields
from cardsift.operators.shaping import select_without_inlining

# The error table truncates payloads to this many characters. Validation uses the full payload.
STORED_PAYLOAD_LENGTH = 10_000

_ROW_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_events(messages: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return `passthrough_cols`, `is_object`, the event fields as strings and `missing_fields`."""
    decoded = messages.withColumn("body", expr("try_validate_utf8(string(data))"))
    fields = parse_json_fields(
        decoded, "body", [*schemas.EVENT_FIELDS, "published_at"], passthrough_cols
    )
    missing_fields = when(col("is_object"), rules.missing_event_fields())
    return fields.withColumn("missing_fields", missing_fields)


def validate_events(parsed: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Cast parsed events to canonical types and add `error_reason`, which is null if valid."""
    typed = select_without_inlining(
        parsed, [*passthrough_cols, "is_object", "missing_fields"], canonical_columns()
    )
    return typed.withColumn("error_reason", rules.event_error()).drop(
        "is_object", "missing_fields"
    )


def clean_events(messages: DataFrame) -> DataFrame:
    """Return one row per message with the stream table columns, `error_reason` and `raw_payload`.

    `processed_at` is taken from `received_at`, so reprocessing a message produces the same row.
    A rejected message uses the transaction ID in its body, falling back to its attributes.
    """
    # Invalid UTF-8 is rejected, but the ID may still be recoverable after replacing the bad bytes.
    decoded = messages.selectExpr(
        "message_id",
        "received_at AS processed_at",
        "attributes.transaction_id AS sender_id",
        "is_valid_utf8(string(data)) AS is_utf8",
        "make_valid_utf8(string(data)) AS body",
    )
    fields = parse_json_fields(
        decoded, "body", [*schemas.EVENT_FIELDS, "published_at"], decoded.columns
    )
    parsed = fields.withColumns(
        {
            "is_object": expr("is_object AND is_utf8"),
            "missing_fields": rules.missing_event_fields(),
            "published_at": to_iso_timestamp("published_at"),
        }
    )
    return validate_events(parsed, [*decoded.columns, "published_at"]).selectExpr(
        "coalesce(nullif(transaction_id, ''), sender_id) AS transaction_id",
        *schemas.LIVE.names[1:],
        "error_reason",
        f"if(error_reason IS NULL, NULL, left(body, {STORED_PAYLOAD_LENGTH})) AS raw_payload",
    )


def purchase_date_within(
    days_back: int = 3650, days_ahead: int = 366
) -> dict[str, Column]:
    """Build a date range constraint to avoid creating partitions far from the processing date."""
    offset_days = datediff("transaction_ts", "processed_at")
    return {"date_out_of_range": offset_days.between(-days_back, days_ahead)}


def not_null(columns: Sequence[str]) -> dict[str, Column]:
    """Build NOT NULL constraints for required columns, since Parquet tables do not enforce them."""
    return {f"null_{name}": isnotnull(name) for name in columns}


def enforce_constraints(
    cleaned: DataFrame, constraints: Mapping[str, Column]
) -> DataFrame:
    """Reject otherwise valid events that violate a named constraint of the sink table.

    Their `raw_payload` is set to the cleaned row as JSON, since that is what the sink rejected.
    """
    if not constraints:
        return cleaned
    rejection_reasons = [
        when(~condition.eqNullSafe(True), f"sink_rejected:{name}")
        for name, condition in constraints.items()
    ]
    validated = cleaned.withColumn(
        "error_reason", coalesce("error_reason", *rejection_reasons)
    )
    row_json = left(
        to_json(struct(*schemas.LIVE.names), _ROW_JSON), lit(STORED_PAYLOAD_LENGTH)
    )
    payload = when(isnotnull("error_reason"), coalesce("raw_payload", row_json))
    return validated.withColumn("raw_payload", payload)


def accepted_rows(cleaned: DataFrame) -> DataFrame:
    """Select the valid events for the stream table."""
    return cleaned.filter("error_reason IS NULL").selectExpr(*schemas.LIVE.names)


def dead_letters(cleaned: DataFrame) -> DataFrame:
    """Select the rejected events for the error table."""
    return cleaned.filter("error_reason IS NOT NULL").selectExpr(*schemas.ERRORS.names)


def verdict_counts() -> list[Column]:
    """Return the `valid_events` and `invalid_events` aggregate expressions for cleaned events."""
    return [
        expr("count_if(error_reason IS NULL) AS valid_events"),
        expr("count(error_reason) AS invalid_events"),
    ]
