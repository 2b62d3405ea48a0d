"""Tests for the unified view and stream health reports, including approximate percentiles."""

from datetime import timedelta

from cardsift import schemas
from cardsift.operators import monitoring, unified
from cardsift.queries import live, live_sql, monitoring_sql, training, training_sql
from cardsift.queries.monitoring import stream_latency
from tests.builders import NOW, make_df, make_transaction
from tests.comparing import parse_utc, sorted_rows, records, collect_tuples


def assert_latencies_match(actual: dict, expected: dict) -> None:
    delays = expected.pop("delays") or []
    p95 = actual.pop("p95_delay_ms")
    n = len(delays)
    within_tolerance = [
        delay
        for rank, delay in enumerate(delays, 1)
        if abs(rank - 0.95 * n) <= 0.01 * n + 1
    ]
    assert actual == expected
    assert p95 in (within_tolerance or [None])


def test_recent_latency(spark, data_dir, duck):
    [actual] = records(stream_latency(spark, data_dir))
    assert_latencies_match(actual, *records(duck.sql(monitoring_sql.RECENT_DELAYS)))


def test_latency_windows(spark, data_dir, duck):
    actual = records(
        live.stream_latency_windows(spark, data_dir).orderBy("window_start")
    )
    expected = records(duck.sql(live_sql.DELAYS_PER_WINDOW).order("window_start"))
    for pair in zip(actual, expected, strict=True):
        assert_latencies_match(*pair)


def test_approximate_cutoff(spark, data_dir, duck):
    [actual] = collect_tuples(training.validation_cutoff(spark, data_dir))
    assert actual in collect_tuples(duck.sql(training_sql.ACCEPTABLE_CUTOFFS))


def test_delays_truncate_toward_zero_and_recency_filter_has_no_upper_bound(spark):
    def make_live_row(offset_minutes, delay_micros):
        processed_at = NOW + timedelta(minutes=offset_minutes)
        published_at = delay_micros and processed_at - timedelta(
            microseconds=delay_micros
        )
        return make_transaction(processed_at=processed_at, published_at=published_at)

    rows = [
        make_live_row(-10, -1999),
        make_live_row(60, -2999),
        make_live_row(0, None),
        make_live_row(-10.001, 10**9),
    ]
    assert collect_tuples(
        monitoring.latency(make_df(spark, schemas.LIVE, rows), NOW)
    ) == [(3, -2, -1)]


def test_reports_handle_empty_stream(spark):
    empty_df = make_df(spark, schemas.LIVE, [])
    errors_df = make_df(spark, schemas.ERRORS, [(NOW, "invalid_json")])
    assert collect_tuples(monitoring.freshness(empty_df, errors_df, NOW)) == [
        (0, 1, None)
    ]
    assert collect_tuples(monitoring.latency(empty_df, NOW)) == [(0, None, None)]
    assert collect_tuples(
        unified.duplicate_audit(empty_df, unified.select_stream_transactions(empty_df))
    ) == [(0, 0, 0)]


def test_errors_are_counted_from_start_of_previous_day(spark):
    timestamps = [
        "2026-03-14 23:59:59",
        "2026-03-15 00:00",
        "2026-03-16 23:00",
        "2026-03-17 00:00",
    ]
    errors_df = make_df(
        spark, schemas.ERRORS, [(parse_utc(ts), "reason") for ts in timestamps]
    )
    report_df = monitoring.errors_by_reason(errors_df, NOW)
    assert collect_tuples(report_df) == [
        ("reason", 3, None, 1, parse_utc(timestamps[2]))
    ]


def test_unified_view_deduplicates_resends_before_time_filter(spark):
    def make_purchase(transaction_id, time, **overrides):
        return make_transaction(
            transaction_id, transaction_ts=parse_utc(f"2020-06-21 {time}"), **overrides
        )

    resend_overrides = {"processed_at": NOW + timedelta(hours=1)}
    history_df = make_df(
        spark, schemas.SILVER, [make_purchase("both", "12:13:37", amount=1.005)]
    )
    live_data = [
        make_purchase("both", "12:13:37"),
        make_purchase("next", "12:14:25.9"),
        make_purchase("outside", "15:00"),
        make_purchase("outside", "12:14", **resend_overrides),
    ]
    live_data = make_df(spark, schemas.LIVE, live_data)
    unified_df = unified.unified_transactions(history_df, live_data)

    in_range_df = unified.time_slice(
        unified_df, parse_utc("2020-06-21 12:13:37"), parse_utc("2020-06-21 12:20")
    )
    assert collect_tuples(in_range_df.drop("time_text", "category")) == [
        ("batch", "both", 1.01, 0),
        ("stream", "both", 12.5, None),
        ("stream", "next", 12.5, None),
    ]
    assert collect_tuples(unified.seam_continuity(unified_df))[0][2:] == (48, 1, 1)
    assert collect_tuples(
        unified.seam_continuity(unified.select_stream_transactions(live_data))
    ) == [(None,) * 3 + (0, 0)]
    assert collect_tuples(unified.duplicate_audit(live_data, unified_df)) == [(4, 3, 3)]
    assert sorted_rows(
        unified.origin_summary(unified_df).select("origin", "last_arrival")
    )[1] == ("stream", NOW)
