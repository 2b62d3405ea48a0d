"""Tests for physical plan properties that affect performance at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from cardsift import schemas
from cardsift.operators import keys, resends, splits
from cardsift.plans import reports
from cardsift.queries import (
    deployed,
    inputs,
    layers,
    live,
    monitoring,
    quality,
    serving,
)
from cardsift.session import setting
from cardsift.sources import tables
from cardsift.sources.datasets import read_table
from cardsift.sources.scratch import materialize
from tests.builders import NOW, make_df, make_transaction
from tests.comparing import assert_same_result


def get_query_plan(df, mode="formatted") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def large_inputs(spark):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (layers.canonical_types, 0),
        (live.event_validate, 0),
        (serving.request_validate, 0),
        (quality.cleaning_preview, 0),
        (inputs.silver, 1),
        (quality.validator_agreement, 1),
        (quality.silver_rule_failures, 1),
        (quality.silver_quality, 2),
        (monitoring.unified_transactions, 2),
        (deployed.score_parity, 2),
        (deployed.worst_mismatches, 2),
        (deployed.labelled_decisions, 3),
        (deployed.live_fraud_analytics, 4),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(
    spark, data_dir, large_inputs, query, shuffles
):
    plan = get_query_plan(query(spark, data_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


def test_only_small_id_lists_are_broadcast(spark, data_dir, large_inputs, monkeypatch):
    def get_plan_operators(df):
        return re.findall(
            r"\w+Join|\w*Exchange|partial_min", get_query_plan(df, "simple")
        )

    broadcast_df = layers.select_by_ids(spark, data_dir)
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 10)
    shuffle_df = layers.select_by_ids(spark, data_dir)

    common_operators = ["SortMergeJoin", "Exchange", "partial_min"]
    assert get_plan_operators(broadcast_df) == [
        *common_operators,
        "BroadcastHashJoin",
        "BroadcastExchange",
        "Exchange",
    ]
    assert get_plan_operators(shuffle_df) == [*common_operators, "Exchange"]
    assert_same_result(broadcast_df, shuffle_df)


def test_pii_columns_are_pruned_from_scan(spark, data_dir):
    [read_schema] = re.findall(
        "ReadSchema: (.*)", get_query_plan(inputs.silver(spark, data_dir))
    )
    assert not re.search("first|last|street|gender|job|unix_time", read_schema)


def test_filter_on_validation_result_does_not_reparse_json(spark, data_dir):
    validated_df = live.event_validate(spark, data_dir)
    parse_count = get_query_plan(validated_df).count("from_json")
    assert (
        get_query_plan(validated_df.where("accepted")).count("from_json")
        == parse_count
        > 0
    )


def test_recency_filters_are_pushed_down(spark, data_dir):
    for query in (monitoring.stream_latency, monitoring.errors_by_reason):
        plan = get_query_plan(query(spark, data_dir))
        assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(processed_at", plan)


def test_top_n_queries_apply_group_limit_before_shuffle(spark, data_dir):
    sample_df = splits.balanced_sample(inputs.silver(spark, data_dir))
    for df in (sample_df, deployed.worst_mismatches(spark, data_dir)):
        assert re.search("WindowGroupLimit.*Partial", get_query_plan(df, "simple"))


def test_resend_deduplication_applies_group_limit_before_shuffle(
    spark, data_dir, monkeypatch
):
    plans = []

    def materialize_spy(df, folder):
        plans.append(get_query_plan(df, "simple"))
        return materialize(df, folder)

    monkeypatch.setattr(resends, "materialize", materialize_spy)
    messages_df = read_table(spark, data_dir, "broker_messages")
    resends.first_sends(messages_df, make_df(spark, schemas.ENVELOPE, []))
    assert re.search("WindowGroupLimit.*Partial", plans[-1])


def test_time_range_reports_prune_partitions(spark, lake):
    lake.table(tables.SILVER).replace(
        make_df(spark, schemas.SILVER, [make_transaction()])
    )
    transactions_plan = get_query_plan(reports.transactions_between(lake, NOW, NOW))
    assert re.search(
        r"PartitionFilters: .*transaction_date#\d+ >= 2026-03-16", transactions_plan
    )
    errors_plan = get_query_plan(reports.recent_errors(lake, NOW))
    assert re.search(
        r"PartitionFilters: .*processed_date#\d+ >= 2026-03-15", errors_plan
    )
