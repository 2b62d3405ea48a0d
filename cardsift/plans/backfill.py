"""Replay holdout records into the live feed, as a backfill or a fault-injection drill."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by

from cardsift import schemas
from cardsift.operators import replay
from cardsift.operators.ranking import with_row_index
from cardsift.sources.csv_files import HOLDOUT_PREFIX, Landing
from cardsift.sources.feeds import Feed
from cardsift.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplayReport:
    """Summary of a replay run: records sent, resume position and `malformed` counts per file."""

    sent: int
    first_time: str | None
    last_time: str | None
    out_of_order: int
    resume_position: int
    malformed: DataFrame


def number_in_file_order(records: DataFrame) -> DataFrame:
    """Return the well-formed landing records, numbered from 0 by file name and position in file."""
    valid_df = with_row_index(
        records.filter("reason IS NULL"), ["source_file", "place"], "record_no"
    )
    return valid_df.select(*schemas.HOLDOUT.names, "source_file")


def replay_files(
    landing: Landing,
    feed_path: object,
    sent_at: datetime,
    start: int | None = None,
    limit: int | None = None,
) -> ReplayReport:
    """Replay the holdout files like `send`, warning about malformed and out-of-order records."""
    raw_records = landing.records(HOLDOUT_PREFIX)
    malformed = raw_records.groupBy("source_file").agg(
        count("reason").alias("malformed_records")
    )
    if malformed_count := raw_records.filter("reason IS NOT NULL").count():
        log.warning(
            "%d malformed records in %s are not sent", malformed_count, landing.folder
        )

    records = number_in_file_order(raw_records)
    feed = Feed(landing.spark, feed_path, replay.FILE_MESSAGE)
    to_send = materialize(
        _select_records_to_send(
            replay.with_out_of_order_flag(records), feed, limit, start
        )
    )
    feed.deliver(
        replay.encode_messages(to_send, sent_at, ["source_file", "out_of_order"])
    )
    summary = to_send.agg(
        count("*"),
        min_by("trans_date_trans_time", "record_no"),
        max_by("trans_date_trans_time", "record_no"),
        count_if("out_of_order"),
    ).first()
    report = ReplayReport(*summary, resume_position(records, feed), malformed)
    log.info("sent %d records, from %s to %s", *summary[:3])
    if report.out_of_order:
        log.warning("%d of the records sent are out of time order", report.out_of_order)
    log.info("the replay resumes at position %d", report.resume_position)
    return report


def open_replay_feed(spark: SparkSession, path: object) -> Feed:
    """Open a feed that the ingest stream can read and whose messages include `record_no`."""
    return Feed(spark, path, replay.REPLAY_MESSAGE)


def _filter_unsent(records: DataFrame, feed: Feed) -> DataFrame:
    """Return records not yet in the feed. Using the feed avoids a checkpoint that could drift."""
    return records.join(feed.read().select("record_no"), "record_no", "left_anti")


def _select_records_to_send(
    records: DataFrame, feed: Feed, limit: int | None, start: int | None
) -> DataFrame:
    eligible = _filter_unsent(records, feed) if start is None else records
    return (
        replay.select_slice(eligible, start or 0, limit)
        if start or limit is not None
        else eligible
    )


def resume_position(records: DataFrame, feed: Feed) -> int:
    """Return the file position of the first unsent record."""
    first_unsent = _filter_unsent(records, feed).agg(F.min("record_no")).first()[0]
    return (
        records
        if first_unsent is None
        else records.filter(col("record_no") < first_unsent)
    ).count()


def send(
    records: DataFrame,
    feed: Feed,
    sent_at: datetime,
    limit: int | None = None,
    start: int | None = None,
) -> int:
    """Send `limit` records, or all remaining ones, and return the resume position.

    By default, resume at the first unsent record and skip those already sent, filling any gaps left
    by earlier slices. If `start` is given, send that slice even if it was sent before.
    """
    feed.deliver(
        replay.encode_messages(
            _select_records_to_send(records, feed, limit, start), sent_at
        )
    )
    position = resume_position(records, feed)
    log.info("the replay resumes at position %d", position)
    return position


def run_fault_drill(
    records: DataFrame,
    feed_path: object,
    sent_at: datetime,
    fault_interval: int = 25,
    max_faults: int | None = None,
) -> DataFrame:
    """Send all records plus corrupted copies, and report the validation result for each copy."""
    feed = Feed(records.sparkSession, feed_path, replay.DRILL_MESSAGE)
    feed.deliver(
        replay.encode_with_faults(records, sent_at, fault_interval, max_faults)
    )
    return replay.evaluate_fault_drill(feed.read())
