"""Live feed queries: replay, message validation and streaming ingestion."""

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from cardsift.operators import events, replay, resends, unified
from cardsift.operators.splits import split_into_loads
from cardsift.plans import backfill, compaction, upkeep
from cardsift.queries import inputs
from cardsift.sources import tables
from cardsift.sources.csv_files import HOLDOUT_PREFIX
from cardsift.sources.datasets import read_table, stream_table
from cardsift.sources.feeds import Feed
from cardsift.sources.lake import Lake
from cardsift.sources.scratch import create_scratch_folder
from cardsift.streaming import dashboards, drills, ingest
from cardsift.streaming.runner import Run

_MESSAGES = "broker_messages"
_DELIVERY = ["message_id", "received_at"]


def _make_run(lake: Lake) -> Run:
    return Run(f"{lake.root}/progress")


def event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into event fields and list any missing required fields.

    A payload must be valid UTF-8 containing exactly one JSON object to count as an event.
    """
    return events.parse_events(read_table(spark, data_dir, _MESSAGES), _DELIVERY)


def event_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message and report the first stream rule it fails, if any."""
    validated = events.validate_events(event_parse(spark, data_dir), _DELIVERY)
    return validated.selectExpr(
        *_DELIVERY, "error_reason IS NULL AS accepted", "error_reason"
    )


def _run_ingest(messages: DataFrame, **constraints: Column) -> ingest.Routing:
    lake = Lake.scratch(messages.sparkSession)
    routing = ingest.Routing(
        lake.table(tables.LIVE), lake.table(tables.ERRORS), constraints
    )
    ingest.start_ingest(messages, routing, _make_run(lake)).awaitTermination()
    return routing


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole feed and return the stream table.

    Duplicates and late events are all stored for auditing; the unified view deduplicates on read.
    """
    return _run_ingest(stream_table(spark, data_dir, _MESSAGES)).accepted.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole feed and return the error (dead-letter) table.

    Invalid messages are stored with their error reason and payload, and do not fail the stream.
    """
    return _run_ingest(stream_table(spark, data_dir, _MESSAGES)).errors.read()


def stream_sink_rejects(
    spark: SparkSession, data_dir: str, days_back: int = 3650, days_ahead: int = 366
) -> DataFrame:
    """Return valid events rejected by the sink's date range constraint.

    They are routed to the error table with the validation failures instead of failing the stream.
    """
    constraints = events.purchase_date_within(days_back, days_ahead)
    errors = _run_ingest(
        stream_table(spark, data_dir, _MESSAGES), **constraints
    ).errors.read()
    return errors.filter("startswith(error_reason, 'sink_rejected:')")


def _seed_stream_tables(lake: Lake, data_dir: str) -> ingest.Routing:
    """Seed the stream and error tables with previously ingested rows."""
    live = lake.table(tables.LIVE)
    errors = lake.table(tables.ERRORS)
    live.append(read_table(lake.spark, data_dir, "stream_transactions"), "initial")
    errors.append(read_table(lake.spark, data_dir, "stream_errors"), "initial")
    return ingest.Routing(live, errors)


def _union_stream_tables(lake: Lake) -> DataFrame:
    valid, rejected = (
        lake.table(spec)
        .read()
        .selectExpr(
            f"'{name}' AS table_name", f"to_date({spec.day.of}) AS partition_date", "*"
        )
        for name, spec in (("valid", tables.LIVE), ("errors", tables.ERRORS))
    )
    return valid.unionByName(rejected, allowMissingColumns=True)


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and messages per table and date after interrupting and restarting ingestion.

    The stream stops between writing a batch and committing it to the checkpoint, so a
    non-idempotent sink would write that batch twice.
    """
    lake = Lake.scratch(spark)
    routing = _seed_stream_tables(lake, data_dir)
    drills.run_with_restart(
        lambda messages, run_config: ingest.start_ingest(messages, routing, run_config),
        read_table(spark, data_dir, _MESSAGES),
        lake.root,
    )
    return (
        _union_stream_tables(lake)
        .groupBy("table_name", "partition_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("message_id").alias("message_count"),
        )
    )


def stream_table_compaction(
    spark: SparkSession, data_dir: str, now: datetime = inputs.NOW + timedelta(days=1)
) -> DataFrame:
    """Ingest three batches, apply retention and compaction, then reload both stream tables.

    Compaction is interrupted once. The last batch is then reprocessed, as in crash recovery, and
    must not duplicate rows that were already compacted.
    """
    lake = Lake.scratch(spark)
    routing = _seed_stream_tables(lake, data_dir)
    feed = Feed(spark, lake.root / "feed")

    def start_query(run_config: Run) -> StreamingQuery:
        return ingest.start_ingest(feed.stream(), routing, run_config)

    *earlier_batches, last_batch = split_into_loads(
        read_table(spark, data_dir, _MESSAGES), "received_at", 3
    )
    for batch in earlier_batches:
        feed.deliver(batch)
        start_query(_make_run(lake)).awaitTermination()
    feed.deliver(last_batch)
    drills.run_until_first_write(start_query, _make_run(lake).checkpoint)

    with suppress(drills.InjectedStop):
        compaction.compact_stream_tables(lake, now, before_commit=drills.stop_now)
    compaction.compact_stream_tables(lake, now)
    start_query(_make_run(lake)).awaitTermination()
    for table in (routing.accepted, routing.errors):
        table.unregister()
    return _union_stream_tables(lake)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed within a ten-minute window and return the remaining messages.

    Delivery is at-least-once. Dropping these duplicates early avoids validating and storing them.
    """
    lake = Lake.scratch(spark)
    deduplicated = lake.table(tables.FIRST_SENDS)
    feed = Feed(spark, lake.root / "feed")
    for batch in split_into_loads(
        read_table(spark, data_dir, _MESSAGES), "publish_time", 2
    ):
        feed.deliver(batch, resends.AS_PUBLISHED)
        ingest.start_dedup(
            feed.stream(), deduplicated, _make_run(lake)
        ).awaitTermination()
    return deduplicated.read().select(
        "message_id", "attributes.transaction_id", "publish_time", "received_at"
    )


def stream_first_arrival_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the deduplicated table of live transactions and return the result.

    Unlike the unified view, which deduplicates on every read, this table is deduplicated on
    write.
    """
    lake = Lake.scratch(spark)
    table = lake.table(tables.FIRST_ARRIVALS)
    table.replace(
        unified.first_arrivals(read_table(spark, data_dir, "stream_transactions"))
    )
    messages = stream_table(spark, data_dir, _MESSAGES)
    ingest.start_first_arrival_merge(
        messages, table, _make_run(lake)
    ).awaitTermination()
    return table.read()


def _run_metrics_stream(
    spark: SparkSession, data_dir: str, start: Callable, spec: tables.TableSpec
) -> DataFrame:
    lake = Lake.scratch(spark)
    table = lake.table(spec)
    start(
        stream_table(spark, data_dir, _MESSAGES), table, _make_run(lake)
    ).awaitTermination()
    return table.read()


def cleaning_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals of valid and invalid events after the last batch."""
    totals = _run_metrics_stream(
        spark, data_dir, dashboards.start_counters, tables.EVENT_COUNTS
    )
    return totals.selectExpr(
        *(f"coalesce(max({name}), 0) AS {name}" for name in totals.columns)
    )


def stream_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the throughput stream and return accepted and rejected event counts per minute."""
    return _run_metrics_stream(
        spark, data_dir, dashboards.start_throughput, tables.THROUGHPUT_WINDOWS
    )


def stream_latency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the latency stream and return mean and p95 latency per ten-minute window."""
    return _run_metrics_stream(
        spark, data_dir, dashboards.start_latency, tables.LATENCY_WINDOWS
    )


def error_retention(
    spark: SparkSession, data_dir: str, now: datetime = inputs.NOW
) -> DataFrame:
    """Return the error table after expiring partitions older than 30 days."""
    lake = Lake.scratch(spark)
    errors = lake.table(tables.ERRORS)
    errors.append(read_table(spark, data_dir, "stream_errors"), "initial")
    upkeep.expire_errors(lake, now)
    return errors.read()


def order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the holdout file is in chronological order, which replay assumes."""
    return replay.audit_record_order(
        read_table(spark, data_dir, "holdout_transactions")
    )


def replay_slices(
    spark: SparkSession, data_dir: str, slice_size: int = 200
) -> DataFrame:
    """Split the holdout into consecutive backfill slices.

    Each row gives a slice's time range and the start offset of the next slice.
    """
    return replay.plan_slices(
        read_table(spark, data_dir, "holdout_transactions"), slice_size
    )


def holdout_replay(
    spark: SparkSession, data_dir: str, sent_at: datetime = inputs.SENT_AT
) -> DataFrame:
    """Replay the holdout, stopping halfway and resuming, and return the feed.

    Messages omit the label because fraud status is unknown at purchase time.
    """
    records = read_table(spark, data_dir, "holdout_transactions")
    feed = backfill.open_replay_feed(spark, create_scratch_folder(spark, "feed"))
    backfill.send(records, feed, sent_at, limit=records.count() // 2)
    backfill.send(records, feed, sent_at)
    return feed.read().selectExpr("record_no", "attributes.*", "string(data) AS body")


def holdout_file_replay(
    spark: SparkSession,
    data_dir: str,
    start: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Replay a slice of the corrupted holdout files, backfill the rest and return the feed.

    The slice defaults to the middle third of the well-formed records.
    """
    landing = inputs.create_landing(spark, data_dir, "damaged_csv_records")
    one_third = landing.records(HOLDOUT_PREFIX).filter("reason IS NULL").count() // 3
    start, limit = (one_third if bound is None else bound for bound in (start, limit))
    feed = Feed(spark, create_scratch_folder(spark, "feed"), replay.FILE_MESSAGE)
    backfill.replay_files(landing, feed.folder, inputs.SENT_AT, start, limit)
    backfill.replay_files(landing, feed.folder, inputs.SENT_AT + timedelta(hours=1))
    return feed.read().selectExpr(
        "record_no AS position",
        "source_file",
        "attributes.transaction_id",
        "string(data) AS body",
        "out_of_order",
    )


def replay_reconciliation(
    spark: SparkSession, data_dir: str, sent_at: datetime = inputs.SENT_AT
) -> DataFrame:
    """Replay the holdout through the ingest stream and count the sent records by outcome."""
    feed = backfill.open_replay_feed(spark, create_scratch_folder(spark, "feed"))
    backfill.send(read_table(spark, data_dir, "holdout_transactions"), feed, sent_at)
    routing = _run_ingest(feed.stream())
    return unified.count_delivery_outcomes(
        routing.accepted.read(), routing.errors.read()
    )


def fault_drill(
    spark: SparkSession, data_dir: str, sent_at: datetime = inputs.SENT_AT
) -> DataFrame:
    """Inject corrupted copies into a holdout replay and check each one's rejection reason.

    The copies have their own IDs, so the error path is tested without affecting real
    transactions.
    """
    records = read_table(spark, data_dir, "holdout_transactions")
    return backfill.run_fault_drill(
        records, create_scratch_folder(spark, "feed"), sent_at
    )
