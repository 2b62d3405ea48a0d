"""Streaming ingestion of the live feed: cleaning, deduplication and first-arrival upserts."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    flatten,
    isnull,
    lit,
    sequence,
    timestamp_micros,
    to_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from cardsift.operators import events, resends, unified
from cardsift.operators.shaping import alias_columns
from cardsift.sources.lake import Table
from cardsift.sources.scratch import temporary_folder
from cardsift.sources.tables import LOAD_ID
from cardsift.sources.upsert import upsert
from cardsift.streaming.runner import Run, start, start_with_step_retries

log = logging.getLogger(__name__)

# Key of the per-batch counts in the query progress's `observedMetrics`.
CLEANING_METRICS = "cleaning"


@dataclass(frozen=True)
class Routing:
    """Routes each cleaned event to either the accepted table or the error table.

    Events that fail cleaning, a required-column check or one of the named `constraints` are written
    to `errors` with the reason. The rest are written to `accepted`, and to each `derived` table via
    its transform. Valid and invalid counts are logged per batch and written to `counts` if it is
    set. Rows that pass cleaning but are rejected by a later check still count as valid.
    """

    accepted: Table
    errors: Table
    constraints: Mapping[str, Column] = field(default_factory=dict)
    derived: Mapping[Table, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )
    counts: Table | None = None

    def write(
        self, cleaned_df: DataFrame, load_id: str, attempt: Callable = call
    ) -> None:
        """Validate and write a batch, keeping it cached while each step runs through `attempt`."""
        rules = {**events.not_null(self.accepted.spec.required), **self.constraints}
        validated_df = events.enforce_constraints(
            cleaned_df.withColumn("valid", isnull("error_reason")), rules
        )
        try:
            self._store(validated_df.persist(), load_id, attempt)
        finally:
            validated_df.unpersist()

    def _store(self, validated_df: DataFrame, load_id: str, attempt: Callable) -> None:
        stats_df = validated_df.selectExpr(
            "count_if(valid)",
            "count_if(NOT valid)",
            "unix_micros(max(processed_at) FILTER (WHERE error_reason IS NULL))",
            "unix_micros(max(processed_at) FILTER (WHERE error_reason IS NOT NULL))",
        )
        valid_count, invalid_count, max_accepted_micros, max_error_micros = attempt(
            stats_df.first
        )
        accepted_df = events.accepted_rows(validated_df)
        attempt(self.accepted.append, accepted_df, load_id, max_accepted_micros)
        attempt(
            self.errors.append,
            events.dead_letters(validated_df),
            load_id,
            max_error_micros,
        )
        for table, transform in self.derived.items():
            attempt(table.append, transform(accepted_df), load_id)

        log.info(
            "batch %s: %d valid and %d invalid events",
            load_id,
            valid_count,
            invalid_count,
        )
        timestamps = [
            ts for ts in (max_accepted_micros, max_error_micros) if ts is not None
        ]
        if self.counts and timestamps:
            values = (
                load_id,
                timestamp_micros(lit(max(timestamps))),
                valid_count,
                invalid_count,
            )
            columns = alias_columns(dict(zip(self.counts.spec.schema.names, values)))
            counts_df = validated_df.sparkSession.range(1, numPartitions=1).select(
                columns
            )
            attempt(self.counts.append, counts_df, load_id)


def clean_with_metrics(messages: DataFrame) -> DataFrame:
    """Clean a stream of messages, reporting valid and invalid event counts for each batch."""
    return events.clean_events(messages).observe(
        CLEANING_METRICS, *events.verdict_counts()
    )


def start_ingest(messages: DataFrame, routing: Routing, run: Run) -> StreamingQuery:
    """Clean and write every message, including late arrivals and duplicates."""
    write_batch = partial(routing.write, attempt=run.attempt)
    return start_with_step_retries(clean_with_metrics(messages), write_batch, run)


def start_first_arrival_merge(
    messages: DataFrame, table: Table, run: Run
) -> StreamingQuery:
    """Upsert the earliest valid delivery of each live transaction, regardless of processing order.

    The target table serves as the state, so duplicates are detected with no time limit.
    """

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        first_arrivals_df = unified.first_arrivals(batch_df)
        upsert(
            table,
            first_arrivals_df,
            "transaction_id",
            unified.ARRIVAL_ORDER,
            keep="least",
        )

    return start(events.accepted_rows(clean_with_metrics(messages)), upsert_batch, run)


def start_dedup(
    messages: DataFrame,
    target: Table,
    run: Run,
    dedup_window: timedelta = resends.QUIET_PERIOD,
    order: Sequence[str] = resends.AS_PUBLISHED,
    then: Routing | None = None,
) -> StreamingQuery:
    """Deduplicate raw messages and append them to `target`.

    A message is dropped if a retained one with the same ID was published within `dedup_window` of
    it. If `then` is given, retained messages are also cleaned, written and counted through it.

    Messages are never dropped just for being late, and if batches arrive in `order`, the result is
    independent of batch boundaries. Each batch reads the table only within `dedup_window` of its own
    messages, which is how IDs expire. Spark's `dropDuplicatesWithinWatermark` is unsuitable: its
    window depends on batch boundaries, and it drops first occurrences behind the watermark.
    """
    window_start = col("publish_time") - dedup_window
    window_end = col("publish_time") + dedup_window

    def deduplicate_and_append(batch_df: DataFrame, load_id: str) -> DataFrame | None:
        start_micros, end_micros, days = batch_df.agg(
            unix_micros(F.min(window_start)),
            unix_micros(F.max(window_end)),
            flatten(collect_set(sequence(to_date(window_start), to_date(window_end)))),
        ).first()
        if start_micros is None:
            return None
        in_range = target.during(
            *(timestamp_micros(lit(bound)) for bound in (start_micros, end_micros))
        )
        existing_df = target.read(
            in_range & target.on_days(set(days)) & (col(LOAD_ID) != load_id)
        )
        with temporary_folder(target.spark) as temp_dir:
            target.append(
                resends.first_sends(
                    batch_df, existing_df, dedup_window, temp_dir, order
                ),
                load_id,
            )
        return target.read(in_range & (col(LOAD_ID) == load_id))

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        deduplicated_df = run.attempt(deduplicate_and_append, batch_df, load_id)
        if deduplicated_df is not None and then is not None:
            then.write(events.clean_events(deduplicated_df), load_id, run.attempt)

    return start_with_step_retries(messages, write_batch, run)
