"""Tests for silver and gold transformations, audits and quality gates, using handwritten rows."""

import random
from datetime import date, timedelta

import pytest

from cardsift import schemas
from cardsift.operators import analytics, audits, gates, layers
from tests.builders import LOADED_AT, make_df, record, make_transaction
from tests.comparing import parse_utc, sorted_rows, records, collect_tuples


def silver(spark, rows, *columns):
    return layers.build_silver(
        make_df(spark, schemas.BRONZE, rows), columns or schemas.SILVER.names
    )


def test_silver_validation_edge_cases(spark):
    valid_rows = [
        record("cent", amt="0.01"),
        record("pole", lat="90", merch_long="-180"),
        record("newborn", dob="2020-02-29"),
        record("sparse", city_pop="abc", category=None, merchant=None, is_fraud=" 1 "),
    ]
    invalid_rows = [
        record("free", amt="0"),
        record("nan", amt="NaN"),
        record("off-globe", lat="90.0001"),
        record("no-place", merch_lat=None),
        record("label", is_fraud="2"),
        record("same-day", dob="2020-03-01"),
        record("no-time", trans_date_trans_time="2020-02-30 10:00:00"),
    ]
    result_df = silver(spark, valid_rows + invalid_rows, "transaction_id")
    assert sorted_rows(result_df) == sorted_rows(
        [(row["trans_num"],) for row in valid_rows]
    )


def test_deduplication_keeps_earliest_valid_record_regardless_of_input_order(spark):
    later_ts = LOADED_AT + timedelta(hours=1)
    rows = [
        record("a", amt="-1"),
        record("a", amt="1", ingestion_timestamp=later_ts),
        record("b", amt="2", row_id="9"),
        record("b", amt="1", row_id="10"),
        record("c", amt="3", row_id="unreadable"),
        record("c", amt="1", row_id="0"),
        record("d", amt="4"),
        record("d", amt="40"),
        record("D", amt="5"),
        record(None, amt="6"),
        record(None, amt="1", source_file="raw/train/b.csv"),
    ] * 2
    expected = sorted_rows(
        [("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 4.0), ("D", 5.0), (None, 6.0)]
    )
    assert (
        sorted_rows(silver(spark, rows).select("transaction_id", "amount")) == expected
    )
    random.Random(3).shuffle(rows)
    assert sorted_rows(silver(spark, rows, "transaction_id", "amount")) == expected

    bronze_df = make_df(spark, schemas.BRONZE, rows)
    assert sorted_rows(
        audits.load_reconciliation(bronze_df, layers.build_silver(bronze_df))
    ) == [
        ("raw/train/a.csv", 20, 2, 12, 6),
        ("raw/train/b.csv", 2, 0, 2, 0),
    ]


def test_fraud_analytics_aggregates_groups_with_and_without_fraud(spark):
    rows = [
        make_transaction(amount=1.005, category=None),
        make_transaction(amount=0.1, is_fraud=1),
        make_transaction(amount=0.2),
        make_transaction(amount=0.015),
    ]
    assert sorted_rows(
        layers.fraud_analytics(make_df(spark, schemas.SILVER, rows))
    ) == [
        ("home", 10, "TX", 3, 1, 33.3333, 0.32, 0.1, 0.11, 0.1),
        (None, 10, "TX", 1, 0, 0.0, 1.01, 0.0, 1.01, None),
    ]


def test_amount_bands_have_inclusive_lower_bounds(spark):
    rows = [make_transaction(amount=amount) for amount in (1000, 500, 200, 50, 49.999)]
    bands_df = analytics.amount_bands(make_df(spark, schemas.SILVER, rows))
    band_names = ["under_50", "50_to_200", "200_to_500", "500_to_1000", "from_1000"]
    assert collect_tuples(bands_df.select("band", "transactions")) == [
        (name, 1) for name in band_names
    ]


def test_select_by_ids_matches_exactly_without_duplicates(spark):
    silver_df = make_df(
        spark,
        schemas.SILVER,
        [make_transaction(transaction_id) for transaction_id in ("a", "b", None)],
    )
    ids_df = make_df(
        spark, "transaction_id string", [("a",), ("a",), ("B",), (None,), ("z",)]
    )
    assert [
        row["transaction_id"]
        for row in records(layers.select_by_ids(silver_df, ids_df))
    ] == ["a"]


def test_clock_skew_audit_handles_extreme_and_missing_epochs(spark):
    rows = [record(), record(unix_time="x"), record(unix_time=str(-(2**63)))]
    [result] = records(audits.clock_skew_audit(make_df(spark, schemas.BRONZE, rows)))
    assert (result["rows_compared"], result["min_days"], result["distinct_skews"]) == (
        2,
        2557,
        2,
    )
    assert result["max_days"] == pytest.approx(2**63 / 86400)
    empty_audit_df = audits.clock_skew_audit(make_df(spark, schemas.BRONZE, []))
    assert collect_tuples(empty_audit_df) == [(0, None, None, 0, None)]


def test_validator_agreement_reports_differences_between_rule_profiles(spark):
    cases = [
        {},
        {"city_pop": "abc"},
        {"category": "crypto"},
        {"is_fraud": "2"},
        {"state": ""},
    ]
    cases.append({"trans_date_trans_time": "2020-03-01T10:00:00Z"})
    rows = [
        record(record_no=record_no, **overrides)
        for record_no, overrides in enumerate(cases)
    ]
    report_df = audits.validator_agreement(make_df(spark, schemas.HOLDOUT, rows))
    assert [
        row[:3] for row in collect_tuples(report_df.orderBy("first_record_no"))
    ] == [
        (True, True, True),
        (True, False, False),
        (True, True, False),
        (False, True, True),
        (True, False, True),
        (False, False, True),
    ]


@pytest.mark.parametrize(
    "rows, failing",
    [
        (
            [
                make_transaction("a"),
                make_transaction("b", transaction_ts=parse_utc("2020-06-30 23:59:59")),
            ],
            [],
        ),
        ([], ["min_rows", "last_date"]),
        ([make_transaction("a")], ["min_rows"]),
        ([make_transaction("a"), make_transaction("a")], ["duplicates"]),
        ([make_transaction("a"), make_transaction(None)], ["duplicates"]),
        (
            [make_transaction("a"), make_transaction("b", merchant_name="fraud_B")],
            ["leftover_prefixes"],
        ),
        (
            [
                make_transaction("a"),
                make_transaction("b", transaction_ts=parse_utc("2020-07-01")),
            ],
            ["last_date"],
        ),
    ],
)
def test_silver_gate_reports_failed_checks(spark, rows, failing):
    expectations = gates.Expectations(min_rows=1, holdout_start=date(2020, 7, 1))
    checks = records(
        gates.silver_gate(make_df(spark, schemas.SILVER, rows), expectations)
    )
    assert [
        check["check_name"] for check in checks if check["passed"] is False
    ] == failing


def test_failed_gate_raises_only_in_strict_mode(spark):
    checks_df = gates.min_rows_gate(make_df(spark, schemas.SILVER, []), 0)
    assert gates.evaluate_gate("rows", checks_df) is False
    with pytest.raises(gates.GateFailed, match="min_rows"):
        gates.evaluate_gate("rows", checks_df, strict=True)


def test_row_count_gate_requires_counts_to_match_manifest(spark):
    ingested_df = make_df(
        spark, "file_path string", [("whole",), ("cut",), ("undeclared",)]
    )
    declared_counts = [("whole", 1), ("cut", 2), ("empty", 0), ("blank", None)]
    manifest_df = make_df(
        spark, "file_path string, declared_rows long", declared_counts
    )
    report_df = gates.row_count_gate(ingested_df, manifest_df)
    assert sorted_rows(report_df) == [
        ("blank", 0, None, False),
        ("cut", 1, 2, False),
        ("empty", 0, 0, True),
        ("undeclared", 1, None, False),
        ("whole", 1, 1, True),
    ]
