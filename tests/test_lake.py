"""Tests for lake tables: partitioning, idempotent writes, upserts, retention and crash recovery."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from cardsift import Lake, schemas
from cardsift.operators import feedback, gates, unified
from cardsift.plans import batch, upkeep
from cardsift.session import setting
from cardsift.sources import key_index, tables, upsert
from cardsift.sources.csv_files import Landing
from cardsift.sources.files import Location
from cardsift.sources.lake import Table
from cardsift.sources.scratch import get_scratch_root, temporary_folder
from tests.builders import (
    LOADED_AT,
    NOW,
    make_csv_line,
    make_df,
    make_transaction,
    write_csv,
)
from tests.comparing import assert_same_result, parse_utc, sorted_rows, collect_tuples


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.folder.uri_path).glob("*=*/**/part-*.parquet"))


def reopen_in_new_catalog(lake: Lake) -> Lake:
    return Lake(lake.spark, lake.root, prefix=f"again_{lake.prefix}")


def make_transaction_on_day(name, day, **overrides):
    return make_transaction(
        name, transaction_ts=parse_utc(f"2020-03-{day:02} 23:59:59"), **overrides
    )


def test_replace_overwrites_table_partitioned_by_day_and_sorted_by_category(
    spark, lake
):
    silver = lake.table(tables.SILVER)
    silver.replace(make_df(spark, schemas.SILVER, [make_transaction_on_day("old", 9)]))
    rows = [
        make_transaction_on_day(str(i), i % 2 + 1, category=str(i * 7 % 10))
        for i in range(40)
    ]
    silver.replace(make_df(spark, schemas.SILVER, rows))

    assert silver.days() == [date(2020, 3, 1), date(2020, 3, 2)]
    assert len(list_data_files(silver)) == 2
    for path in list_data_files(silver):
        categories = pq.ParquetFile(path).read()["category"].to_pylist()
        assert categories == sorted(categories)
    assert_same_result(
        reopen_in_new_catalog(lake).table(tables.SILVER).read(), silver.read()
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS transaction_id",
        "0L AS is_fraud",
        "timestamp'2026-03-01' labelled_at",
    )
    labels = lake.table(tables.LABELS)
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"):
        labels.replace(df)
    assert len(labels.days()) == 1 and len(list_data_files(labels)) == 8


def test_append_is_idempotent_per_load_id(spark, lake):
    live = lake.table(tables.LIVE)
    df = make_df(spark, schemas.LIVE, [make_transaction_on_day("a", 1)] * 2)
    for load_id in ("first", "second", "first"):
        live.append(df, load_id)
    assert live.read().count() == 4
    with pytest.raises(ValueError, match="load id"):
        live.append(df, "../up")


def test_rejects_write_modes_that_would_lose_data(spark, lake):
    df = make_df(spark, schemas.SILVER, [make_transaction()])
    with pytest.raises(ValueError, match="no appends"):
        lake.table(tables.SILVER).append(df, "first")
    with pytest.raises(ValueError, match="by date"):
        lake.table(tables.BRONZE).replace_days(df)


def test_rejects_catalog_name_collision_between_lakes(lake, tmp_path):
    lake.table(tables.BRONZE)
    with pytest.raises(ValueError, match="another lake"):
        Lake(lake.spark, tmp_path, lake.prefix).table(tables.BRONZE)


def test_write_handles_special_characters_in_path_and_preserves_session_config(
    spark, lake, tmp_path
):
    special_path_lake = Lake(spark, tmp_path / "it's 100% é", lake.prefix)
    special_path_lake.table(tables.SILVER).replace(
        make_df(spark, schemas.SILVER, [make_transaction_on_day("a", 1)])
    )
    assert special_path_lake.table(tables.SILVER).read().count() == 1

    [data_file] = list_data_files(special_path_lake.table(tables.SILVER))
    ts_index = schemas.SILVER.names.index("transaction_ts")
    assert (
        pq.ParquetFile(data_file)
        .metadata.row_group(0)
        .column(ts_index)
        .statistics.has_min_max
    )
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) is None


def test_unified_view_reflects_writes_to_source_tables(spark, lake):
    upkeep.provision(lake)
    view = lake.catalog_name(tables.UNIFIED_VIEW)
    assert spark.table(view).count() == 0

    silver_df = make_df(
        spark, schemas.SILVER, [make_transaction("both"), make_transaction(None)]
    )
    duplicates = [
        make_transaction_on_day("both", 1, message_id="9"),
        make_transaction_on_day("both", 2, message_id="10"),
    ]
    live_df = make_df(spark, schemas.LIVE, duplicates)
    lake.table(tables.SILVER).replace(silver_df)
    lake.table(tables.LIVE).append(live_df, "first")
    assert_same_result(
        spark.table(view), unified.unified_transactions(silver_df, live_df)
    )


def test_retention_permanently_drops_expired_partitions(spark, lake):
    timestamps = [
        "2026-02-13 00:00",
        "2026-02-13 23:59:59",
        "2026-02-14 00:00",
        "2027-01-01 00:00",
    ]
    errors = lake.table(tables.ERRORS)
    for load_id in ("first", "second"):
        errors.append(
            make_df(
                spark, schemas.ERRORS, [(parse_utc(t), "reason") for t in timestamps]
            ),
            load_id,
        )

    assert upkeep.expire_errors(lake, NOW) == [date(2026, 2, 13)]
    assert upkeep.expire_errors(lake, NOW) == []
    spark.catalog.recoverPartitions(errors.name)
    errors.append(
        make_df(spark, schemas.ERRORS, [(parse_utc(timestamps[0]), "reason")]), "late"
    )
    for table in (errors, reopen_in_new_catalog(lake).table(tables.ERRORS)):
        assert sorted_rows(table.read().select("processed_at")) == sorted_rows(
            [(parse_utc(t),) for t in timestamps[2:] * 2]
        )


EARLIER_INGESTION = {"ingestion_timestamp": LOADED_AT - timedelta(days=1)}
STORED = [
    make_transaction_on_day("moves", 1),
    make_transaction_on_day("ties", 2),
    make_transaction_on_day(None, 3),
    make_transaction_on_day("neighbour", 3),
]
INCOMING = [
    make_transaction_on_day("moves", 4, **EARLIER_INGESTION),
    make_transaction_on_day("ties", 2, amount=1.0),
    make_transaction_on_day(None, 3, amount=2.0, **EARLIER_INGESTION),
    make_transaction_on_day("new", 5),
]
MERGED = [INCOMING[0], STORED[1], INCOMING[2], STORED[3], INCOMING[3]]


def merge(table, rows):
    incoming_df = make_df(table.spark, schemas.SILVER, rows)
    return upsert.upsert(
        table, incoming_df, "transaction_id", schemas.LINEAGE.names, keep="least"
    )


@pytest.mark.parametrize("broadcast_limit", [upsert.MAX_BROADCAST_KEYS, 0])
def test_upsert_rewrites_only_changed_partitions(
    spark, lake, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_KEYS", broadcast_limit)
    silver = lake.table(tables.SILVER)
    silver.replace(make_df(spark, schemas.SILVER, STORED))
    files_before = list_data_files(silver)

    assert merge(silver, INCOMING) == [date(2020, 3, day) for day in (1, 3, 4, 5)]
    assert [
        path.parent.name[-10:] for path in files_before & list_data_files(silver)
    ] == ["2020-03-02"]
    assert merge(silver, INCOMING) == []

    files_before, inserted = list_data_files(silver), make_transaction_on_day(
        "inserted", 2
    )
    assert merge(silver, [inserted]) == [date(2020, 3, 2)]
    assert files_before < list_data_files(silver)
    for table in (silver, reopen_in_new_catalog(lake).table(tables.SILVER)):
        assert_same_result(
            table.read(), make_df(spark, schemas.SILVER, [*MERGED, inserted])
        )


def test_interrupted_upsert_is_recovered_by_next_upsert(spark, lake, monkeypatch):
    silver = lake.table(tables.SILVER)
    silver.replace(make_df(spark, schemas.SILVER, STORED))

    def truncate_partition_and_fail(table, df):
        table.empty_day(date(2020, 3, 3))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_days", truncate_partition_and_fail)
        merge(silver, INCOMING)
    assert silver.read().count() == 2

    latest = make_transaction_on_day("latest", 3)
    merge(silver, [latest])
    merge(silver, INCOMING)
    assert_same_result(silver.read(), make_df(spark, schemas.SILVER, [*MERGED, latest]))


def test_interrupted_inserts_recover_without_data_loss_or_duplicates(
    spark, lake, monkeypatch
):
    silver = lake.table(tables.SILVER)
    silver.replace(make_df(spark, schemas.SILVER, STORED))
    original_move_to = Location.move_to

    def fail_on_last_partition(source, target):
        if "2020-03-05" in str(target):
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_on_last_partition)
        merge(silver, INCOMING)

    assert merge(silver, INCOMING) == []
    for table in (silver, reopen_in_new_catalog(lake).table(tables.SILVER)):
        assert_same_result(table.read(), make_df(spark, schemas.SILVER, MERGED))


def test_merge_labels_is_independent_of_load_order(spark, lake):
    day = timedelta(days=1)
    loads = [
        [("overturned", 0, NOW + day), ("clash", 1, NOW), ("kept", 1, NOW)],
        [("overturned", 1, NOW), ("clash", 0, NOW), ("raised", 0, NOW), (None, 1, NOW)],
        [("kept", 2, NOW + day), ("kept", None, NOW + day), ("raised", 1, NOW)],
    ]
    for load in loads:
        upkeep.merge_labels(lake, make_df(spark, schemas.LABELS, load))
    stored_df = lake.table(tables.LABELS).read()
    assert sorted_rows(stored_df.drop("labelled_at")) == [
        ("clash", 1),
        ("kept", 1),
        ("overturned", 0),
        ("raised", 1),
    ]
    single_batch_df = make_df(
        spark, schemas.LABELS, [row for load in reversed(loads) for row in load]
    )
    assert_same_result(stored_df, feedback.latest_labels(single_batch_df))


def test_refresh_resumes_after_gate_failure_and_detects_new_files(
    spark, lake, tmp_path
):
    write_csv(
        tmp_path / "raw/train/a.csv",
        [make_csv_line("a"), make_csv_line("a"), "cut,short"],
    )
    write_csv(tmp_path / "holdout/b.csv", [make_csv_line("sealed")])
    landing = Landing(spark, tmp_path)

    def refresh(min_rows):
        gate_runner = batch.Inspection(
            gates.Expectations(min_rows=min_rows), strict=True
        )
        return batch.refresh(landing, lake, LOADED_AT, gate_runner)

    def get_row_counts():
        return [row[1] for row in collect_tuples(batch.layer_volumes(lake))]

    with pytest.raises(gates.GateFailed, match="min_rows"):
        refresh(min_rows=5)
    assert get_row_counts() == [2, 1, 0, 0]
    assert collect_tuples(lake.table(tables.BRONZE_REJECTS).read()) == [
        ("wrong_field_count", "cut,short", 1, LOADED_AT, "raw/train/a.csv")
    ]

    silver_files = list_data_files(lake.table(tables.SILVER))
    assert all(refresh(min_rows=0).values())
    assert list_data_files(lake.table(tables.SILVER)) == silver_files
    assert get_row_counts() == [2, 1, 1, 1]

    write_csv(tmp_path / "raw/train/c.csv", [make_csv_line("c", state="NY")])
    refresh(min_rows=0)
    assert get_row_counts() == [3, 2, 2, 2]
    marker_files = Path(lake.table(tables.SILVER).folder.uri_path).glob(".built_from*")
    assert len(list(marker_files)) == 1


def test_strict_refresh_fails_on_truncated_file_before_writing_bronze(
    spark, lake, tmp_path
):
    write_csv(tmp_path / "raw/train/a.csv", [make_csv_line("a")])
    write_csv(tmp_path / "holdout/b.csv", [])
    (tmp_path / "manifest").mkdir()
    (tmp_path / "manifest/a.json").write_text(
        '{"file_path":"raw/train/a.csv","declared_rows":2}'
    )
    with pytest.raises(gates.GateFailed, match="row_counts"):
        batch.refresh(
            Landing(spark, tmp_path), lake, LOADED_AT, batch.Inspection(strict=True)
        )
    assert lake.table(tables.BRONZE).read().isEmpty()


def test_gate_runner_stores_and_counts_all_failed_checks(spark, lake):
    checks_df = spark.range(500).selectExpr(
        "string(id) AS file_path", "id < 3 AS passed"
    )
    gate_runner = batch.Inspection(strict=True, record=lake.table(tables.GATE_CHECKS))
    with pytest.raises(gates.GateFailed, match="failed 497 checks"):
        gate_runner.apply("row_counts", checks_df)
    assert (
        gate_runner.record.read()
        .filter("NOT passed")
        .select("details")
        .distinct()
        .count()
        == 497
    )


def test_indexed_upsert_does_not_shuffle_existing_data(spark, lake, monkeypatch):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(key_index, "MAX_WRITES", 2)
    table = lake.table(replace(tables.SILVER, indexed=True))
    table.replace(make_df(spark, schemas.SILVER, STORED))
    moved_row = make_transaction_on_day("new", 6, **EARLIER_INGESTION)
    for rows in (INCOMING, [moved_row], INCOMING):
        merge(table, rows)
    assert_same_result(
        table.read(), make_df(spark, schemas.SILVER, [*MERGED[:-1], moved_row])
    )

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        matched_df = upsert.lookup_key_hashes(
            table, "transaction_id", spark.range(9).toDF("key_hash")
        )
        plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert plan.index("Bucketed: true") < plan.index("Exchange")

    table.replace(make_df(spark, schemas.SILVER, [make_transaction_on_day("other", 9)]))
    assert merge(table, [make_transaction_on_day("other", 8, **EARLIER_INGESTION)]) == [
        date(2020, 3, 8),
        date(2020, 3, 9),
    ]


def test_temporary_folder_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with temporary_folder(spark) as folder:
        assert folder.exists()
        assert folder.uri_path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not folder.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
