"""Streaming tests covering multiple micro-batches, late data, batch retries and restarts."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from cardsift import schemas
from cardsift.operators import events, replay, resends
from cardsift.plans import backfill
from cardsift.queries import live, live_sql
from cardsift.session import setting
from cardsift.sources import tables
from cardsift.sources.csv_files import Landing
from cardsift.sources.feeds import Feed
from cardsift.sources.lake import Table
from cardsift.streaming import dashboards, drills, ingest
from cardsift.streaming.live import start_live_ingest
from cardsift.streaming.runner import Run
from tests.builders import (
    NOW,
    make_csv_line,
    make_event,
    make_df,
    make_message,
    record,
    write_csv,
)
from tests.comparing import assert_same_result, sorted_rows, records, collect_tuples

SENT_AT = NOW.isoformat()
# The second delivery is a day late and contains a duplicate of a message in the first.
DELIVERIES = [
    [
        make_message("1", make_event("a", published_at=SENT_AT), seconds=30),
        make_message("2", "junk", seconds=59.999),
        make_message(
            "3",
            make_event("b", trans_date_trans_time="2020-03-09 10:00:00"),
            seconds=86_400,
        ),
    ],
    [
        make_message("1", make_event("a", published_at=SENT_AT), seconds=30),
        make_message("4", make_event("b", amt="-1"), seconds=0),
        make_message("5", make_event("b", published_at=SENT_AT), seconds=60),
    ],
]


def run_with_interruptions(lake, start_query, deliveries=DELIVERIES):
    """Run a query once per delivery, stopping and restarting the last run after its first write."""
    feed = Feed(lake.spark, lake.root / "feed")
    checkpoint = f"{lake.root}/progress"
    for delivery in deliveries:
        feed.deliver(make_df(lake.spark, schemas.ENVELOPE, delivery).coalesce(2))
        if delivery is deliveries[-1]:
            drills.run_until_first_write(
                lambda config: start_query(feed.stream(), config), checkpoint
            )
        query = start_query(feed.stream(), Run(checkpoint))
        query.awaitTermination()
    return query


def test_ingest_matches_batch_cleaning_and_writes_exactly_once(spark, lake):
    routing = ingest.Routing(lake.table(tables.LIVE), lake.table(tables.ERRORS))
    query = run_with_interruptions(
        lake, lambda df, config: ingest.start_ingest(df, routing, config)
    )
    metrics = query.lastProgress.observedMetrics[ingest.CLEANING_METRICS]
    assert (metrics["valid_events"], metrics["invalid_events"]) == (2, 1)

    feed = Feed(spark, lake.root / "feed")
    ingest.start_ingest(
        feed.stream(), routing, Run(f"{lake.root}/progress")
    ).awaitTermination()
    cleaned_df = events.clean_events(feed.read())
    assert_same_result(routing.accepted.read(), events.accepted_rows(cleaned_df))
    assert_same_result(routing.errors.read(), events.dead_letters(cleaned_df))

    ingest.start_ingest(
        feed.stream(), routing, Run(f"{lake.root}/another")
    ).awaitTermination()
    assert routing.accepted.read().count() == 8


def test_running_stream_processes_new_deliveries(spark, lake):
    feed = Feed(spark, lake.root / "feed")
    counts_table = lake.table(tables.EVENT_COUNTS)
    config = Run(f"{lake.root}/progress", interval="200 milliseconds")
    query = dashboards.start_counters(feed.stream(), counts_table, config)
    try:
        for delivery, expected in zip(DELIVERIES, [(2, 1), (4, 2)]):
            feed.deliver(make_df(spark, schemas.ENVELOPE, delivery))
            query.processAllAvailable()
            assert collect_tuples(counts_table.read()) == [expected]
    finally:
        query.stop()


def test_feed_ignores_unpublished_deliveries(spark, lake):
    feed = Feed(spark, lake.root / "feed")
    counts_table = lake.table(tables.EVENT_COUNTS)
    df = make_df(spark, schemas.ENVELOPE, DELIVERIES[0])
    df.write.parquet(f"{feed.folder}/_draft-abandoned")
    feed.deliver(df)
    dashboards.start_counters(
        feed.stream(), counts_table, Run(f"{lake.root}/done")
    ).awaitTermination()
    assert (feed.read().count(), collect_tuples(counts_table.read())) == (3, [(2, 1)])


@pytest.mark.parametrize("as_folder", [True, False])
def test_dataset_table_stream_ignores_sibling_tables(spark, tmp_path, as_folder):
    df = make_df(spark, schemas.ENVELOPE, DELIVERIES[0])
    pq.write_table(df.toArrow(), tmp_path / "neighbour.parquet")
    df.write.partitionBy("message_id").parquet(str(tmp_path / "partitioned.parquet"))
    if as_folder:
        df.write.parquet(str(tmp_path / "broker_messages.parquet"))
    else:
        pq.write_table(df.toArrow(), tmp_path / "broker_messages.parquet")
    assert collect_tuples(live.cleaning_counters(spark, str(tmp_path))) == [(2, 1)]


def test_throughput_counts_late_events(lake):
    table = lake.table(tables.THROUGHPUT_WINDOWS)
    run_with_interruptions(
        lake, lambda df, config: dashboards.start_throughput(df, table, config)
    )
    assert sorted(collect_tuples(table.read())) == [
        (NOW, 2, 2),
        (NOW + timedelta(minutes=1), 1, 0),
        (NOW + timedelta(days=1), 1, 0),
    ]


def test_latency_counts_late_events(lake):
    table = lake.table(tables.LATENCY_WINDOWS)
    run_with_interruptions(
        lake, lambda df, config: dashboards.start_latency(df, table, config)
    )
    assert sorted(collect_tuples(table.read())) == [
        (NOW, 3, 40_000, 60_000),
        (NOW + timedelta(days=1), 1, None, None),
    ]


def test_earlier_arrival_replaces_stored_row_across_date_partitions(lake):
    table = lake.table(tables.FIRST_ARRIVALS)
    run_with_interruptions(
        lake, lambda df, config: ingest.start_first_arrival_merge(df, table, config)
    )
    assert sorted_rows(table.read().select("transaction_id", "message_id")) == [
        ("a", "1"),
        ("b", "5"),
    ]


def test_deduplicates_across_batches_before_cleaning(lake):
    def build_message(txn_id, minute):
        return make_message(
            f"{txn_id}@{minute}", make_event(txn_id), minute * 60, sender=txn_id
        )

    key_edge_cases = [
        make_message("x"),
        make_message("x"),
        make_message("y", sender=""),
        make_message("z", sender="x"),
    ]
    deliveries = [
        [build_message("a", 0), build_message("b", 1), *key_edge_cases],
        [
            build_message("a", 7),
            build_message("b", 11),
            build_message("a", 14),
            build_message("b", 11.001),
            build_message("a", 24),
        ],
    ]
    dedup_table = lake.table(tables.FIRST_SENDS)
    routing = ingest.Routing(lake.table(tables.LIVE), lake.table(tables.ERRORS))
    run_with_interruptions(
        lake,
        lambda df, config: ingest.start_dedup(df, dedup_table, config, then=routing),
        deliveries,
    )
    valid_messages = [
        build_message("a", 0),
        build_message("a", 14),
        build_message("b", 1),
        build_message("b", 11.001),
    ]
    assert_same_result(
        dedup_table.read(),
        make_df(lake.spark, schemas.ENVELOPE, valid_messages + key_edge_cases[1:]),
    )
    assert (routing.accepted.read().count(), routing.errors.read().count()) == (4, 3)


def test_late_data_is_retained_and_write_retries_are_idempotent(spark, lake):
    def build_message(txn_id, publish_minute, receive_minute, body=None):
        message = make_message(
            f"{txn_id}@{publish_minute}",
            body or make_event(txn_id),
            publish_minute * 60,
            sender=txn_id,
        )
        return message | {"received_at": NOW + timedelta(minutes=receive_minute)}

    messages = [
        build_message("a", 120, 120),
        build_message("a", 0, 121),
        build_message("a", 110, 122),
        build_message("a", 5, 123),
    ]
    messages += [build_message("b", 0, 0, "junk"), build_message("b", 1, 124)]
    feed = Feed(spark, lake.root / "feed")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        with setting(spark, "spark.sql.shuffle.partitions", "2"):
            feed.deliver(
                make_df(spark, schemas.ENVELOPE, messages), resends.AS_RECEIVED
            )
    faulty_lake = drills.FaultInjectingLake(spark, lake.root, lake.prefix)
    config = Run(f"{lake.root}/done")
    start_live_ingest(
        feed.stream(max_batch_bytes=1), faulty_lake, config, True
    ).awaitTermination()

    assert sorted_rows(lake.table(tables.LIVE).read().select("message_id")) == [
        ("a@0",),
        ("a@120",),
    ]
    assert sorted_rows(lake.table(tables.ERRORS).read().select("message_id")) == [
        ("b@0",)
    ]
    counts_df = lake.table(tables.BATCH_COUNTS).read()
    assert collect_tuples(
        counts_df.groupBy().sum("valid_events", "invalid_events")
    ) == [(2, 1)]
    assert len((lake.root / "done/commits").names()) == 2


def count_appends(monkeypatch, failures):
    """Count append attempts per table and fail the first `failures` appends to the error table."""
    attempts = Counter()
    original_append = Table.append

    def patched_append(table, *args):
        attempts[table.spec.name] += 1
        if table.spec == tables.ERRORS and attempts[table.spec.name] <= failures:
            raise OSError("a failure made up for the test")
        original_append(table, *args)

    monkeypatch.setattr(Table, "append", patched_append)
    return attempts


@pytest.mark.parametrize("drop_resends", [False, True])
def test_retries_only_the_failed_write(spark, lake, monkeypatch, drop_resends):
    feed = Feed(spark, lake.root / "feed")
    config = Run(f"{lake.root}/done", retry_waits=(0, 0))
    feed.deliver(make_df(spark, schemas.ENVELOPE, DELIVERIES[0]))
    attempts = count_appends(monkeypatch, failures=2)
    start_live_ingest(feed.stream(), lake, config, drop_resends).awaitTermination()

    specs = tables.FIRST_SENDS, tables.LIVE, tables.ERRORS, tables.BATCH_COUNTS
    assert [attempts[spec.name] for spec in specs] == [int(drop_resends), 1, 3, 1]
    assert [lake.table(spec).read().count() for spec in specs[1:]] == [2, 1, 1]


def test_stream_fails_after_exhausting_retries_and_recovers_on_restart(
    spark, lake, monkeypatch
):
    feed = Feed(spark, lake.root / "feed")
    config = Run(f"{lake.root}/done", retry_waits=(0, 0))
    feed.deliver(make_df(spark, schemas.ENVELOPE, DELIVERIES[0]))
    attempts = count_appends(monkeypatch, failures=3)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        start_live_ingest(feed.stream(), lake, config, True).awaitTermination()
    assert attempts[tables.ERRORS.name] == 3

    start_live_ingest(feed.stream(), lake, config, True).awaitTermination()
    specs = tables.LIVE, tables.ERRORS, tables.BATCH_COUNTS
    assert [lake.table(spec).read().count() for spec in specs] == [2, 1, 1]


def test_single_first_sends_file_is_split_across_tasks(spark, lake):
    rng = random.Random(5)
    dedup_table = lake.table(tables.FIRST_SENDS)
    # Use random bytes as synthetic payloads because they do not compress.
    messages = [
        make_message(str(n)) | {"data": rng.randbytes(4000)} for n in range(3000)
    ]
    dedup_table.append(make_df(spark, schemas.ENVELOPE, messages), "load")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        stored_df = dedup_table.read()
        rows_per_partition = [
            count
            for _, count in collect_tuples(
                stored_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert len(stored_df.inputFiles()) == 1
    assert sum(rows_per_partition) == 3000 and max(rows_per_partition) < 2000


def reference_dedup(messages, order=resends.AS_PUBLISHED):
    times_by_id, deduplicated = defaultdict(list), []
    for message in sorted(messages, key=lambda row: [row[name] for name in order]):
        txn_id, publish_time = (
            message["attributes"]["transaction_id"],
            message["publish_time"],
        )
        if all(
            abs(publish_time - other_time) > resends.QUIET_PERIOD
            for other_time in times_by_id[txn_id]
        ):
            times_by_id[txn_id].append(publish_time)
            deduplicated.append(message)
    return deduplicated


@pytest.mark.parametrize(
    "order", [resends.AS_PUBLISHED, resends.AS_RECEIVED], ids=lambda o: o[0]
)
@pytest.mark.parametrize("sends, periods", [(1000, 256), (6, 3), (1, 1)])
def test_dedup_with_hot_keys_matches_sequential_reference(
    spark, monkeypatch, sends, periods, order
):
    monkeypatch.setattr(resends, "SENDS_PER_PERIOD", sends)
    monkeypatch.setattr(resends, "PERIODS_PER_PASS", periods)
    rng = random.Random(7)
    publish_seconds_by_id = {
        "dense": [rng.randrange(4500) for _ in range(2500)],
        "bursts": [
            start + rng.uniform(0, 90) for start in (0, 550, 1300, 1850, 4000) * 40
        ],
        "on-the-edge": range(0, 4500, 300),
        **{f"rare{n}": [rng.uniform(0, 4500) for _ in range(n)] for n in range(1, 12)},
    }
    messages = [
        make_message(f"{txn_id}-{index}", seconds=second, sender=txn_id)
        for txn_id, publish_seconds in publish_seconds_by_id.items()
        for index, second in enumerate(publish_seconds)
    ]
    for message in messages:
        message["received_at"] += timedelta(
            seconds=rng.choice([0, rng.uniform(-4000, 4000)])
        )
    cutoff = sorted(message[order[0]] for message in messages)[
        200 if order == resends.AS_PUBLISHED else 2
    ]
    expected = reference_dedup(messages, order)

    def make_envelope_df(rows, before_cutoff):
        selected_rows = [
            row for row in rows if (row[order[0]] < cutoff) == before_cutoff
        ]
        return make_df(spark, schemas.ENVELOPE, selected_rows)

    actual_df = resends.first_sends(
        make_envelope_df(messages, False), make_envelope_df(expected, True), order=order
    )
    assert_same_result(actual_df, make_envelope_df(expected, False))


def test_full_feed_dead_letters_match_reference_sql(spark, data_dir, duck):
    rejected_rows = records(
        duck.sql(f"""SELECT * FROM ({live_sql.REJECTED_DELIVERIES}) r JOIN (
                SELECT DISTINCT data, attributes.transaction_id AS sender, message_id,
                    make_timestamp(epoch_us(received_at)) AS processed_at
                FROM broker_messages) USING (message_id, processed_at)""")
    )
    for row in rejected_rows:
        payload = row["data"].decode(errors="replace")
        try:
            payload_txn_id = json.loads(payload).get("trans_num")
        except (ValueError, AttributeError):
            payload_txn_id = None
        row.update(
            transaction_id=payload_txn_id or row["sender"], raw_payload=payload[:10_000]
        )
    assert rejected_rows
    expected_df = make_df(spark, schemas.ERRORS, rejected_rows)
    assert_same_result(live.stream_dead_letters(spark, data_dir), expected_df)


def test_full_feed_sink_rejects_match_reference_sql(spark, data_dir, duck):
    rejected_df = live.stream_sink_rejects(spark, data_dir)
    assert_same_result(
        rejected_df.drop("raw_payload"), duck.sql(live_sql.SINK_REJECTED_ROWS)
    )
    payloads = [json.loads(row["raw_payload"]) for row in records(rejected_df)]
    assert payloads and all(list(payload) == schemas.LIVE.names for payload in payloads)


def test_replay_resumes_and_sends_each_record_once_without_label(spark, tmp_path):
    edge_case_fields = {"merchant": 'a"b\\c\n\t\x01/é😀', "amt": None}
    rows = [
        record(None if n == 0 else f"t{n}", record_no=n * n - 3, **edge_case_fields)
        for n in range(7)
    ]
    holdout_df = make_df(spark, schemas.HOLDOUT, rows[::-1])
    feed = backfill.open_replay_feed(spark, tmp_path)

    assert backfill.resume_position(holdout_df, feed) == 0
    assert [
        backfill.send(holdout_df, feed, NOW, limit) for limit in (2, 3, None, 5)
    ] == [2, 5, 7, 7]

    for row, message in zip(
        rows, records(feed.read().orderBy("record_no")), strict=True
    ):
        body = {name: row[name] or "" for name in schemas.EVENT_FIELDS}
        body["published_at"] = "2026-03-16T12:00:00.000+00:00"
        assert message["data"].decode() == json.dumps(
            body, separators=(",", ":"), ensure_ascii=False
        )
        assert message["attributes"] == {
            "transaction_id": body["trans_num"],
            "source": "replay",
        }

    assert backfill.send(holdout_df, feed, NOW, limit=2, start=1) == 7
    duplicates_df = feed.read().groupBy("record_no").count().filter("count = 2")
    assert sorted(collect_tuples(duplicates_df)) == [(-2, 2), (1, 2)]


def test_file_replay_preserves_source_order_and_fills_gaps_on_resume(spark, tmp_path):
    event_times = dict(zip("abcdef", "135246"))
    lines = [
        make_csv_line(n, row_id=str(-ord(n)), trans_date_trans_time=t)
        for n, t in event_times.items()
    ]
    write_csv(tmp_path / "holdout/1.csv", [*lines[:2], "cut,short", lines[2]])
    write_csv(tmp_path / "holdout/2.csv", lines[3:])
    write_csv(tmp_path / "raw/train/0.csv", [make_csv_line("history")])
    landing = Landing(spark, tmp_path)
    feed = Feed(spark, tmp_path / "feed", replay.FILE_MESSAGE)

    runs = [
        backfill.replay_files(landing, feed.folder, NOW, *range_args)
        for range_args in ((3, 2), (), ())
    ]
    summaries = [
        (r.sent, r.first_time, r.last_time, r.out_of_order, r.resume_position)
        for r in runs
    ]
    assert summaries == [
        (2, "2", "4", 1, 0),
        (4, "1", "6", 0, 6),
        (0, None, None, 0, 6),
    ]
    assert sorted_rows(runs[0].malformed) == [
        ("holdout/1.csv", 1),
        ("holdout/2.csv", 0),
    ]
    assert sorted_rows(
        feed.read().select("record_no", "attributes.transaction_id")
    ) == [*enumerate(event_times)]


def test_fault_injection_yields_distinct_error_reasons_and_preserves_original_messages(
    spark,
):
    holdout_df = make_df(
        spark, schemas.HOLDOUT, [record(f"t{n}", record_no=2 * n) for n in range(200)]
    )
    messages_df = replay.encode_with_faults(holdout_df, NOW, max_faults=6)

    results = records(replay.evaluate_fault_drill(messages_df).orderBy("fault_no"))
    assert [row["record_no"] for row in results] == [48, 98, 148, 198, 248, 298]
    assert all(row["matched"] for row in results)
    assert len({row["actual_reason"] for row in results}) == 6
    assert collect_tuples(
        events.clean_events(messages_df).agg(*events.verdict_counts())
    ) == [(200, 6)]

    payloads_by_fault = {row["fault_no"]: row["data"] for row in records(messages_df)}
    assert "amt" not in json.loads(payloads_by_fault[3]) and payloads_by_fault[
        5
    ].endswith(b',"amt":')
    original_df = messages_df.filter("fault_no IS NULL").drop(
        "fault_no", "expected_reason"
    )
    assert_same_result(original_df, replay.encode_messages(holdout_df, NOW))
