"""Deduplicate messages that are republished within a time window.

Messages are evaluated in a given order. One is dropped if a previously kept message for the same
transaction was published within the window, earlier or later. This rule is sequential, and a feed
may be heavily skewed toward one transaction id, so no task receives all of a hot key's messages.
Each pass takes only the first N messages per time bucket, a limit every task can apply before the
shuffle, and scans them in order until it would need one that the limit excluded. The unresolved
messages of those keys go to another pass. Nearly all keys are resolved in the first pass.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    size,
    struct,
    unix_micros,
)

from cardsift import schemas
from cardsift.operators.keys import min_row_per_key
from cardsift.operators.ranking import top_per_group
from cardsift.sources.files import Location
from cardsift.sources.scratch import materialize

QUIET_PERIOD = timedelta(minutes=10)

AS_PUBLISHED = ("publish_time", "message_id", "received_at")
AS_RECEIVED = ("received_at", "message_id", "publish_time")

# Per-key limits for one pass: messages per time bucket, and buckets in each direction.
SENDS_PER_PERIOD = 1000
PERIODS_PER_PASS = 256
# Broadcast up to this many kept timestamps of unresolved keys; above that, use a shuffle join.
MAX_BROADCAST_SENDS = 500_000


def _dedup_key() -> Column:
    """Hash the transaction id, or the message id if there is none, into a fixed-size key."""
    transaction = "'transaction:' || nullif(attributes.transaction_id, '')"
    return expr(
        f"unhex(sha2(coalesce({transaction}, 'message:' || message_id), 256)) AS sender"
    )


def first_sends(
    messages: DataFrame,
    already_kept: DataFrame,
    dedup_window: timedelta = QUIET_PERIOD,
    folder: Location | None = None,
    order: Sequence[str] = AS_PUBLISHED,
) -> DataFrame:
    """Deduplicate messages against each other and `already_kept`, returning full envelopes.

    Intermediate results are written to `folder`, which must outlive the returned DataFrame.
    """
    window_us = dedup_window // timedelta(microseconds=1)
    sent_us = unix_micros("publish_time")
    # Among messages with the same key and microsecond, only the first can ever be kept.
    candidates = min_row_per_key(
        messages.select("*", _dedup_key(), sent_us.alias("sent")),
        ["sender", "sent"],
        [*order, "attributes", "data"],
        ["sender", "sent", *schemas.ENVELOPE.names],
    )
    candidates = materialize(candidates, folder)
    times = candidates.select("sender", "sent", struct(*order).alias("turn"))
    pending = _drop_sends_within_window(
        times, already_kept.select(_dedup_key(), sent_us.alias("sent")), window_us
    )
    pending = pending.withColumn("last_kept", lit(None).cast("long"))
    kept = []
    while True:
        pass_result = materialize(_run_dedup_pass(pending, window_us), folder)
        kept.append(pass_result.select("sender", explode("kept").alias("sent")))
        unresolved = pass_result.filter("unsettled").select("sender", "kept")
        lookup_size = unresolved.agg(F.sum(size("kept"))).first()[0]
        if not lookup_size:
            break
        lookup = (
            broadcast(unresolved) if lookup_size <= MAX_BROADCAST_SENDS else unresolved
        )
        remaining = pending.join(lookup, "sender").filter(
            f"NOT {_within_window_sql('kept', 'sent', 'sent', window_us)}"
        )
        pending = materialize(
            remaining.selectExpr(*times.columns, "kept[0] AS last_kept"), folder
        )

    kept_keys = reduce(DataFrame.unionByName, kept)
    return candidates.join(kept_keys, ["sender", "sent"], "left_semi").select(
        *schemas.ENVELOPE.names
    )


def _within_window_sql(times: str, start: str, end: str, window_us: int) -> str:
    """Build a SQL predicate: the window around one of `times` covers all of `start` to `end`."""
    return f"exists({times}, time -> time - {window_us} <= {start} AND {end} <= time + {window_us})"


def _drop_sends_within_window(
    candidates: DataFrame, kept: DataFrame, window_us: int
) -> DataFrame:
    """Drop candidates within a kept message's window, joining only same and adjacent buckets."""
    bucket = col("sent") - pmod("sent", lit(window_us + 1))
    nearby_buckets = explode(
        array(bucket - window_us - 1, bucket, bucket + window_us + 1)
    )
    kept = kept.select("sender", "sent", nearby_buckets).toDF(
        "kept_sender", "kept_at", "period"
    )
    keys_match = (col("sender") == col("kept_sender")) & (bucket == col("period"))
    return candidates.join(
        kept, keys_match & expr(f"abs(sent - kept_at) <= {window_us}"), "left_anti"
    )


def _run_dedup_pass(pending: DataFrame, window_us: int) -> DataFrame:
    """Run one pass, returning each key's `kept` timestamps (last kept first) and `unsettled` flag.

    Time buckets are aligned to the key's last kept message, because in a dense feed the next kept
    messages fall just after the start of each bucket. Messages beyond the bucket limit, and all
    messages in the first pass, share one unbounded bucket. A bucket that hits the row limit may be
    truncated, so the scan continues past it only if a kept message's window covers the whole bucket.
    """
    offset = "(sent - last_kept - 1)"
    bucket_no = f"({offset} - pmod({offset}, {window_us + 1})) DIV {window_us + 1}"
    bounded_no = f"if(abs({bucket_no}) < {PERIODS_PER_PASS}, {bucket_no}, NULL)"
    bucketed = pending.withColumn(
        "start", expr(f"last_kept + 1 + {bounded_no} * {window_us + 1}")
    )
    candidates = top_per_group(
        bucketed, ["sender", "start"], SENDS_PER_PERIOD, ["turn"]
    )

    is_duplicate = _within_window_sql(
        "so_far.kept", "send.sent", "send.sent", window_us
    )
    covers_bucket = _within_window_sql(
        "so_far.kept", "send.start", f"send.start + {window_us}", window_us
    )
    scan_sql = f"""aggregate(
        sort_array(collect_list(struct(turn, sent, start, place = {SENDS_PER_PERIOD} AS hides))),
        named_struct('kept', CAST(array() AS ARRAY<BIGINT>), 'unsettled', false),
        (so_far, send) -> CASE
            WHEN so_far.unsettled THEN so_far
            WHEN {is_duplicate} THEN named_struct(
                'kept', so_far.kept,
                'unsettled', send.hides AND {covers_bucket} IS NOT TRUE)
            ELSE named_struct(
                'kept', concat(array(send.sent), so_far.kept),
                'unsettled', send.hides AND send.start IS NULL)
            END)"""
    return (
        candidates.groupBy("sender")
        .agg(expr(scan_sql).alias("result"))
        .select("sender", "result.*")
    )
