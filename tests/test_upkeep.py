"""Table maintenance tests: compaction, retention, partition pruning and incremental gold refresh."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cardsift import schemas
from cardsift.operators import layers, monitoring
from cardsift.plans import batch, compaction, incremental, reports, upkeep
from cardsift.queries import inputs_sql, live, live_sql
from cardsift.sources import tables
from cardsift.sources.csv_files import Landing
from cardsift.sources.loads import LoadLog
from cardsift.streaming import drills
from tests.builders import LOADED_AT, NOW, make_csv_line, make_df, record, write_csv
from tests.comparing import assert_same_result, sorted_rows, collect_tuples
from tests.test_lake import (
    list_data_files,
    reopen_in_new_catalog,
    make_transaction_on_day,
)

STREAM_ID = "0123456789abcdef"


def append(lake, load_id: str, *rows: dict) -> None:
    lake.table(tables.LIVE).append(
        make_df(lake.spark, schemas.LIVE, list(rows)), load_id
    )


def assert_transactions_visible(lake, *expected_ids: str) -> None:
    """Assert that the table, a fresh catalog and the stored view return exactly these transactions."""
    reopened_table = reopen_in_new_catalog(lake).table(tables.LIVE)
    view_df = lake.spark.table(lake.catalog_name(tables.UNIFIED_VIEW))
    for df in (lake.table(tables.LIVE).read(), reopened_table.read(), view_df):
        assert [
            txn_id for txn_id, in sorted_rows(df.select("transaction_id"))
        ] == sorted(expected_ids)
    reopened_table.unregister()


def test_compaction_does_not_lose_or_duplicate_rows(spark, lake):
    upkeep.provision(lake)
    table = lake.table(tables.LIVE)
    last_batch = [
        make_transaction_on_day("d", 1, category="a"),
        make_transaction_on_day("e", 3),
    ]
    append(
        lake,
        "initial",
        make_transaction_on_day("a", 1),
        make_transaction_on_day("b", 2),
    )
    append(lake, f"{STREAM_ID}_9", make_transaction_on_day("c", 1, category="z"))
    append(lake, f"{STREAM_ID}_10", *last_batch)
    already_compact_files = {
        path for path in list_data_files(table) if "2020-03-01" not in str(path)
    }

    with pytest.raises(drills.InjectedStop):
        compaction.compact_stream_tables(lake, NOW, before_commit=drills.stop_now)
    assert_transactions_visible(lake, *"abcde")
    report = collect_tuples(
        compaction.compact_stream_tables(lake, NOW).drop("table_name")
    )
    assert [row[1:] for row in report] == [(3, 3, 3, 1), (1, 1, 1, 1), (1, 1, 1, 1)]
    [compacted_file] = [
        path for path in list_data_files(table) if "=fold-" in str(path)
    ]
    assert pq.ParquetFile(compacted_file).read()["category"].to_pylist() == [
        "a",
        "home",
        "z",
    ]
    assert already_compact_files < list_data_files(table)

    append(lake, f"{STREAM_ID}_10", *last_batch)
    spark.catalog.recoverPartitions(table.name)
    assert_transactions_visible(lake, *"abcde")
    files_before = list_data_files(table)
    compaction.compact_stream_tables(lake, NOW)
    assert list_data_files(table) == files_before and len(table.obsolete_folders()) == 3

    append(lake, f"{STREAM_ID}_11", make_transaction_on_day("f", 1))
    compaction.compact_stream_tables(lake, NOW)
    assert_transactions_visible(lake, *"abcdef")
    assert table.partitions().count() == 3


def test_compaction_skips_partially_written_batch(lake, monkeypatch):
    append(
        lake,
        f"{STREAM_ID}_0",
        make_transaction_on_day("a", 1),
        make_transaction_on_day("b", 2),
    )
    append(lake, f"{STREAM_ID}_1", make_transaction_on_day("c", 2))
    with monkeypatch.context() as patch:
        patch.setattr(LoadLog, "record", lambda *_: None)
        append(lake, f"{STREAM_ID}_2", make_transaction_on_day("d", 1))
    compaction.compact_stream_tables(lake, NOW)
    append(
        lake,
        f"{STREAM_ID}_2",
        make_transaction_on_day("d", 1),
        make_transaction_on_day("e", 2),
    )
    assert_transactions_visible(lake, *"abcde")


def test_compaction_preserves_full_feed_results(spark, data_dir, duck):
    compacted_df = live.stream_table_compaction(spark, data_dir)
    expected_valid = duck.sql(f"{inputs_sql.LIVE} UNION ALL {live_sql.STREAM_INGEST}")
    assert_same_result(
        compacted_df.filter("table_name = 'valid'").select(*schemas.LIVE.names),
        expected_valid,
    )
    expected_errors = duck.sql(
        f"""SELECT processed_at, error_reason, message_id FROM ({inputs_sql.ERRORS})
        UNION ALL {live_sql.REJECTED_DELIVERIES}"""
    ).filter("processed_at >= TIMESTAMP '2026-02-15'")
    assert_same_result(
        compacted_df.filter("table_name = 'errors'").select(*expected_errors.columns),
        expected_errors,
    )


def test_monitoring_reports_read_only_recent_loads(spark, lake):
    for name, age_minutes in (("old", 4000), ("earlier", 31), ("edge", 30), ("new", 1)):
        append(
            lake,
            name,
            make_transaction_on_day(
                name, 1, processed_at=NOW - timedelta(minutes=age_minutes)
            ),
        )
    table = lake.table(tables.LIVE)
    errors_df = make_df(spark, schemas.ERRORS, [])
    snapshot_df = make_df(spark, schemas.LIVE, collect_tuples(table.read()))
    for path in list_data_files(table):
        if path.parent.name in ("load_id=old", "load_id=earlier"):
            path.write_bytes(b"made up for the test: opening this file would fail")

    for now in (NOW, NOW + timedelta(days=9)):
        expected_reports = {
            "stream_latency": monitoring.latency(snapshot_df, now),
            "throughput_per_minute": monitoring.throughput_per_minute(snapshot_df, now),
            "latest_arrivals": monitoring.latest_arrivals(snapshot_df, now),
            "stream_freshness": monitoring.freshness(snapshot_df, errors_df, now),
        }
        for name, expected_df in expected_reports.items():
            assert_same_result(reports.REPORTS[name](lake, now), expected_df)


def test_freshness_reports_latest_arrival_after_compaction(lake):
    append(
        lake,
        "old",
        make_transaction_on_day("a", 1, processed_at=NOW - timedelta(days=2)),
    )
    append(lake, "new", make_transaction_on_day("b", 1))
    compaction.compact_stream_tables(lake, NOW)
    report_df = reports.REPORTS["stream_freshness"](lake, NOW + timedelta(hours=1))
    assert collect_tuples(report_df) == [(0, 0, NOW)]


def test_gold_refresh_resumes_after_interruption_and_reads_only_changed_partitions(
    spark, lake, tmp_path
):
    def make_purchase(txn_id: str, day: int, **overrides: str) -> dict:
        return {
            "trans_num": txn_id,
            "trans_date_trans_time": f"2020-03-0{day} 10:00:00",
            **overrides,
        }

    existing_rows = [
        make_purchase("moves", 1, state="NY"),
        make_purchase("b", 2, amt="0.004"),
        make_purchase("c", 3),
    ]
    incoming_rows = [
        make_purchase("moves", 4, amt="0.004"),
        make_purchase("new", 3, is_fraud="1"),
    ]
    silver = batch.write_silver(
        lake, make_df(spark, schemas.BRONZE, [record(**row) for row in existing_rows])
    )
    ml_input = batch.write_ml_input(lake, silver.read())
    batch.write_analytics_by_day(lake, layers.daily_fraud_totals(silver.read()))
    write_csv(
        tmp_path / "raw/train/a.csv", [make_csv_line(**row) for row in incoming_rows]
    )
    landing = Landing(spark, tmp_path)
    earlier_load_time = LOADED_AT - timedelta(1)
    files_before = list_data_files(ml_input)

    with pytest.raises(drills.InjectedStop):
        incremental.merge_and_refresh(
            landing, lake, earlier_load_time, after_silver=drills.stop_now
        )
    merged_df = make_df(spark, schemas.SILVER, collect_tuples(silver.read()))

    def corrupt_unchanged_partition() -> None:
        [path] = Path(silver.folder.uri_path).glob("*=2020-03-02/part-*")
        path.write_bytes(b"made up for the test: opening this file would fail")

    changed_dates = incremental.merge_and_refresh(
        landing, lake, earlier_load_time, corrupt_unchanged_partition
    )
    assert changed_dates == [date(2020, 3, day) for day in (1, 3, 4)]
    assert [
        path.parent.name[-10:] for path in files_before & list_data_files(ml_input)
    ] == ["2020-03-02"]
    assert_same_result(ml_input.read(), layers.ml_input(merged_df))
    analytics_df = lake.table(tables.FRAUD_ANALYTICS).read()
    assert_same_result(analytics_df, layers.fraud_analytics(merged_df))
    assert collect_tuples(analytics_df.agg(count("*"), F.sum("total_amount"))) == [
        (1, 25.01)
    ]
