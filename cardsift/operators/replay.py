"""Replay numbered records as live messages: order checks, slicing, encoding and fault injection."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    substring_index,
    to_json,
    when,
)

from cardsift import schemas
from cardsift.functions.clock import to_utc, timestamp_literal
from cardsift.operators import events
from cardsift.operators.ranking import with_row_index

REPLAY_MESSAGE = schemas.build_schema(schemas.ENVELOPE, record_no=schemas.LONG)
FILE_MESSAGE = schemas.build_schema(
    REPLAY_MESSAGE, source_file=schemas.TEXT, out_of_order=schemas.BOOLEAN
)
DRILL_MESSAGE = schemas.build_schema(
    REPLAY_MESSAGE, fault_no=schemas.LONG, expected_reason=schemas.TEXT
)


@dataclass(frozen=True)
class Fault:
    """A fault to inject: overwrite a field, drop it (no value), or truncate the body at it."""

    expected_reason: str
    field: str
    value: str | None = None
    cut_off: bool = False


# Faults injected during a drill, in round-robin order.
FAULTS = (
    Fault("non_positive_amount", "amt", "-12.50"),
    Fault(
        "invalid_type:trans_date_trans_time",
        "trans_date_trans_time",
        "2020-13-45 25:61:00",
    ),
    Fault("out_of_range:customer_lat", "lat", "123.45"),
    Fault("missing_field:amt", "amt"),
    Fault("birth_not_before_transaction", "dob", "2030-01-01"),
    Fault("invalid_json", "amt", cut_off=True),
)
FAULT_ID_PREFIX = "test-invalid-"

# Adjacent runs of records are merged 2**16 at a time, which covers 64-bit numbers in 4 steps.
_RUN_BITS = 16


def audit_record_order(records: DataFrame) -> DataFrame:
    """Count the records whose timestamp string sorts before that of the previous record.

    Each record starts as a run of length one. Adjacent runs are merged in a tree aggregation that
    compares only their boundaries, so no task sorts more than 65,536 runs per group.
    """
    runs = records.selectExpr(
        "record_no AS run_no",
        "1L AS records",
        "0L AS out_of_order",
        "trans_date_trans_time AS first_time",
        "trans_date_trans_time AS last_time",
    )
    merge_window = Window.partitionBy("joined_no").orderBy("run_no")
    previous_time = lag("last_time").over(merge_window)
    is_out_of_order = coalesce("first_time", lit("")) < previous_time
    merge_aggs = [
        expr("coalesce(sum(records), 0) AS records"),
        expr("coalesce(sum(out_of_order), 0) + count_if(steps_back) AS out_of_order"),
        expr("min_by(first_time, run_no) AS first_time"),
        expr("max_by(last_time, run_no) AS last_time"),
    ]

    def compare_boundaries(runs: DataFrame, group_key: Column) -> DataFrame:
        return runs.withColumn("joined_no", group_key).withColumn(
            "steps_back", is_out_of_order
        )

    for _ in range(64 // _RUN_BITS - 1):
        runs = compare_boundaries(runs, shiftright("run_no", _RUN_BITS))
        runs = (
            runs.groupBy("joined_no")
            .agg(*merge_aggs)
            .withColumnRenamed("joined_no", "run_no")
        )
    return compare_boundaries(runs, lit(0)).agg(*merge_aggs)


def with_out_of_order_flag(records: DataFrame) -> DataFrame:
    """Flag the records that `audit_record_order` counts. Record numbers must be contiguous."""
    previous = records.selectExpr(
        "record_no + 1 AS record_no", "trans_date_trans_time AS previous"
    )
    is_out_of_order = expr("(coalesce(trans_date_trans_time, '') < previous) IS TRUE")
    joined = records.join(previous, "record_no", "left")
    return joined.withColumn("out_of_order", is_out_of_order).drop("previous")


def plan_slices(records: DataFrame, limit: int) -> DataFrame:
    """Return the bounds and resume position of each slice of `limit` records in file order."""
    times = records.selectExpr("record_no", "trans_date_trans_time AS time_text")
    start = expr(f"position DIV {limit} * {limit}").alias("start_position")
    return (
        with_row_index(times, ["record_no"])
        .groupBy(start)
        .agg(
            count("*").alias("records"),
            (F.max("position") + 1).alias("resume_position"),
            F.min("record_no").alias("first_record_no"),
            F.max("record_no").alias("last_record_no"),
            min_by("time_text", "record_no").alias("first_time"),
            max_by("time_text", "record_no").alias("last_time"),
        )
    )


def select_slice(records: DataFrame, start: int, limit: int | None) -> DataFrame:
    """Return `limit` records from file position `start`, or all remaining if `limit` is None.

    Only the record numbers are ranked; the full records are selected with a range filter.
    """
    indexed = with_row_index(records.select("record_no"), ["record_no"])
    in_slice = indexed.filter(col("position") >= start)
    if limit is not None:
        in_slice = in_slice.filter(col("position") < start + limit)
    first, last = in_slice.agg(F.min("record_no"), F.max("record_no")).first()
    return records.filter(col("record_no").between(lit(first), lit(last)))


def _select_event_fields(
    records: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    field_exprs = (
        f"coalesce(`{name}`, '') AS `{name}`" for name in schemas.EVENT_FIELDS
    )
    return records.selectExpr("record_no", *field_exprs, *passthrough_cols)


def _build_json_body(sent_at: datetime) -> Column:
    published_at = lit(to_utc(sent_at).isoformat(timespec="milliseconds")).alias(
        "published_at"
    )
    return to_json(
        struct(*schemas.EVENT_FIELDS, published_at), {"ignoreNullFields": "true"}
    )


def _build_envelope(body: Column, source: str, sent_at: datetime) -> list[Column]:
    attributes = struct(
        col("trans_num").alias("transaction_id"), lit(source).alias("source")
    )
    return [
        concat_ws("-", lit(source), "record_no").alias("message_id"),
        body.cast("binary").alias("data"),
        attributes.alias("attributes"),
        timestamp_literal(sent_at).alias("publish_time"),
        timestamp_literal(sent_at).alias("received_at"),
        col("record_no"),
    ]


def encode_messages(
    records: DataFrame, sent_at: datetime, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Encode each record as a payment terminal would send it: unvalidated and unlabelled."""
    envelope = _build_envelope(_build_json_body(sent_at), "replay", sent_at)
    return _select_event_fields(records, passthrough_cols).select(
        *envelope, *passthrough_cols
    )


def encode_with_faults(
    records: DataFrame,
    sent_at: datetime,
    fault_interval: int = 25,
    max_faults: int | None = None,
) -> DataFrame:
    """Encode all records, plus a corrupted copy of every `fault_interval`-th one in file order.

    Each copy has its own id, a `fault_no` and the `expected_reason` for its rejection.
    """
    fields = with_row_index(_select_event_fields(records), ["record_no"])
    copies = fields.filter(col("position") % fault_interval == fault_interval - 1)
    copies = copies.withColumn("fault_no", expr(f"position DIV {fault_interval}"))
    if max_faults is not None:
        copies = copies.filter(col("fault_no") < max_faults)

    fault_index = (col("fault_no") % len(FAULTS)).cast("int")
    overrides = {
        "trans_num": concat(lit(FAULT_ID_PREFIX), col("fault_no").cast("string"))
    }
    body = _build_json_body(sent_at)
    for index, fault in enumerate(FAULTS):
        if fault.cut_off:
            key = f'"{fault.field}":'
            truncated_body = concat(substring_index(body, key, 1), lit(key))
            body = when(fault_index == index, truncated_body).otherwise(body)
        else:
            fallback = overrides.get(fault.field, col(fault.field))
            overrides[fault.field] = when(fault_index == index, fault.value).otherwise(
                fallback
            )

    corrupted = copies.withColumns(overrides).select(
        *_build_envelope(body, "fault_drill", sent_at),
        "fault_no",
        lit([fault.expected_reason for fault in FAULTS])[fault_index].alias(
            "expected_reason"
        ),
    )
    return encode_messages(fields, sent_at).unionByName(
        corrupted, allowMissingColumns=True
    )


def evaluate_fault_drill(messages: DataFrame) -> DataFrame:
    """Validate a drill's corrupted messages and compare actual with expected rejection reasons."""
    corrupted = messages.filter("fault_no IS NOT NULL")
    corrupted = corrupted.withColumn("fault_id", col("attributes.transaction_id"))
    passthrough_cols = ["fault_no", "record_no", "fault_id", "expected_reason"]
    return events.validate_events(
        events.parse_events(corrupted, passthrough_cols), passthrough_cols
    ).selectExpr(
        "fault_no",
        "record_no",
        "fault_id AS transaction_id",
        "expected_reason",
        "error_reason AS actual_reason",
        "error_reason <=> expected_reason AS matched",
    )
