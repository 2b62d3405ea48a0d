"""Edge-case tests for safe type conversions, features and exact rounding."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cardsift import schemas
from cardsift.functions import conversions, exact, scores
from cardsift.operators.encoding import feature_table
from cardsift.session import setting
from tests.builders import make_df, make_transaction
from tests.comparing import parse_utc, records, collect_tuples

CASES = {
    conversions.to_number: (
        {
            "12.50": 12.5,
            " -3 ": -3.0,
            "+.5": 0.5,
            "5.": 5.0,
            "1.25E2": 125.0,
            "1e308": 1e308,
        },
        [
            "NaN",
            "inf",
            "-Infinity",
            "1e999",
            "-1e999",
            "2.5d",
            "1f",
            "12,50",
            "0x1p3",
            ".",
            "1e",
        ]
        + ["1\n", "\t1", "١٢", "1 2", "9" * 50_000 + "x"],
    ),
    conversions.to_integer: (
        {" 007 ": 7, "+1": 1, "-9223372036854775808": -(2**63)},
        ["1.0", "1_000", "1e3", "9223372036854775808", "-", "１"],
    ),
    conversions.to_whole_number: (
        {"12": 12, " 12.000 ": 12, "-0.0": 0},
        ["12.5", "12.", "1e2", ".0"],
    ),
    conversions.to_date: (
        {"2020-2-29": date(2020, 2, 29), "0001-01-01": date(1, 1, 1)},
        [
            "2019-02-29",
            "0000-01-01",
            "2020",
            "2020-01",
            " 2020-01-01",
            "2020-01-01 00:00:00",
        ],
    ),
    conversions.to_iso_date: (
        {"2020-02-29": date(2020, 2, 29)},
        ["2020-2-29", "2020-02-30"],
    ),
    conversions.to_timestamp: (
        {
            "2020-6-1 1:2:3": parse_utc("2020-06-01 01:02:03"),
            "1582-10-10 00:00:00": parse_utc("1582-10-10"),
        },
        [
            "2020-13-45 25:61:00",
            "2020-01-01 24:00:00",
            "2020-01-01 10:00:60",
            "2020-01-01",
        ]
        + ["2020-01-01T10:00:00", "2020-01-01 10:00:00Z", "2020-01-01 10:00:00.5"],
    ),
    conversions.to_iso_timestamp: (
        {
            "2020-06-21": parse_utc("2020-06-21"),
            "2020-06-21 22:30": parse_utc("2020-06-21 22:30"),
            "2020-06-21T22:30Z": parse_utc("2020-06-21 22:30"),
            "2020-06-21T22:30-03": parse_utc("2020-06-22 01:30"),
            "2020-06-21T22:30:00-03:00": parse_utc("2020-06-22 01:30"),
            "2020-06-21 22:30:00+0530": parse_utc("2020-06-21 17:00"),
            "2020-06-21T22:30:00.123456999Z": parse_utc("2020-06-21 22:30:00.123456"),
        },
        [
            "2020",
            "2020-06-21Z",
            "2020-06-21T22",
            "2020-06-21 22:30:00 UTC",
            "2020-6-21 22:30",
        ]
        + ["2020-06-21T22:30:00.", "2020-06-21T22:30+05:61", "2020-06-31T00:00"],
    ),
    conversions.strip_merchant_prefix: (
        {
            "fraud_fraud_A": "fraud_A",
            "A fraud_B": "A fraud_B",
            "Fraud_A": "Fraud_A",
            "": "",
        },
        [],
    ),
}


@pytest.mark.parametrize("convert", CASES, ids=lambda convert: convert.__name__)
def test_conversion(spark, convert):
    valid_cases, invalid_inputs = CASES[convert]
    expected = dict.fromkeys([None, "", *invalid_inputs]) | valid_cases
    df = make_df(spark, "text string", [(text,) for text in expected]).repartition(1)
    assert (
        dict(collect_tuples(df.select("text", convert("text").alias("value"))))
        == expected
    )


def features(spark, feature_name, *overrides):
    df = make_df(
        spark, schemas.SILVER, [make_transaction(**override) for override in overrides]
    )
    return [row[feature_name] for row in records(feature_table(df))]


def test_is_night_covers_10pm_to_4am(spark):
    times = ["21:59:59", "22:00:00", "03:59:59", "04:00:00"]
    overrides = [{"transaction_ts": parse_utc(f"1969-03-01 {time}")} for time in times]
    assert features(spark, "is_night", *overrides) == [False, True, True, False]


def test_leap_day_birthday_is_march_first_in_non_leap_years(spark):
    days = ["2019-02-28", "2019-03-01", "2020-02-29"]
    overrides = [
        {"transaction_ts": parse_utc(day), "customer_dob": date(2000, 2, 29)}
        for day in days
    ]
    assert features(spark, "age", *overrides) == [18, 19, 20]


def test_distance_handles_antipodes_and_propagates_nulls(spark):
    origin = {"customer_lat": 0.0, "customer_long": 0.0, "merchant_lat": 0.0}
    overrides = [
        origin | {"merchant_long": degrees} for degrees in (0.0, 1.0, 180.0, None)
    ]
    *distances, null_distance = features(spark, "distance_km", *overrides)
    assert distances == pytest.approx([0, 111.1949, 20015.0868], abs=1e-4)
    assert null_distance is None


def test_features_ignore_session_time_zone(spark):
    sunday_night = {
        "transaction_ts": parse_utc("2020-03-01 23:30"),
        "customer_dob": date(2000, 3, 2),
    }
    with setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        actual = [
            features(spark, name, sunday_night)
            for name in ("hour", "day_of_week", "age")
        ]
    assert actual == [[23], [1], [19]]


def round_half_up(value: Decimal, digits: int) -> float:
    return float(value.quantize(Decimal(10) ** -digits, ROUND_HALF_UP))


def aggregate_money(df, *keys):
    amount = col("amount")
    partial_sums = col("parts")
    totals = df.groupBy(*keys, exact.magnitude(amount).alias("magnitude"))
    totals = totals.agg(
        exact.money_partial_sums(amount).alias("parts"), count(amount).alias("n")
    )
    mean = exact.money_mean(partial_sums, F.sum("n"))
    return totals.groupBy(*keys).agg(
        exact.money_sum(partial_sums).alias("total"), mean.alias("mean")
    )


def test_sums_means_and_rates_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = {
        key: [
            (rng.randrange(1, 4000) * 5 / 1000, rng.randrange(-9, 9))
            for _ in range(key % 8 + 1)
        ]
        for key in range(400)
    }
    rows = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    rows = make_df(spark, "key int, amount double, number long", rows)
    number = col("number")
    result_df = rows.groupBy("key").agg(
        exact.integer_mean(number, 0).cast("double").alias("whole"),
        exact.percent(count_if(number > 0), count("*"), 0).alias("rate"),
    )
    for key, *values in collect_tuples(
        aggregate_money(rows, "key").join(result_df, "key")
    ):
        pairs = groups[key]
        total = sum(Decimal(repr(value)) for value, _ in pairs)
        assert values == [
            round_half_up(total, 2),
            round_half_up(total / len(pairs), 2),
            round_half_up(Decimal(sum(n for _, n in pairs)) / len(pairs), 0),
            round_half_up(Decimal(100 * sum(n > 0 for _, n in pairs)) / len(pairs), 0),
        ]


def test_aggregates_handle_large_values_without_overflow(spark):
    df = make_df(
        spark, "amount double, number long", [(1e300, 2**63 - 1), (1.0, 2**63 - 1)]
    )
    result_df = df.agg(
        exact.integer_mean(col("number"), 0).alias("whole"),
        exact.percent(lit(0), lit(0), 4).alias("rate"),
    )
    assert collect_tuples(aggregate_money(df)) + collect_tuples(result_df) == [
        (1e300, 5e299),
        (2**63 - 1, None),
    ]


def test_sums_are_independent_of_row_order_at_any_magnitude(spark):
    rng = random.Random(3)
    groups = [
        [1e20] + [5000.0] * 99,
        [9e19] * 50,
        [rng.uniform(1, 9) * 10.0**n for n in range(60)],
    ]
    rows = [(key, amount) for key, amounts in enumerate(groups) for amount in amounts]
    forward, backward = (
        sorted(
            collect_tuples(
                aggregate_money(
                    make_df(spark, "key int, amount double", ordered_rows), "key"
                )
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward
    assert [total for _, total, _ in forward] == pytest.approx(
        [*map(math.fsum, groups)], rel=5e-16
    )


def test_fraud_probability_uses_first_positive_class_entry(spark):
    cases = [
        ([("0", 0.7), ("1", 0.3)], 0.3),
        ([None, ("1", 1.0), ("1", 0.2)], 1.0),
        ([("1", None), ("1", 0.2)], None),
        ([("1", float("nan"))], None),
        ([("1", 1.2)], None),
        ([("1", -0.1)], None),
        ([("0", 0.5), (" 1", 0.5)], None),
        ([], None),
        (None, None),
    ]
    score_log_df = make_df(
        spark, schemas.SCORE_LOG, [{"class_probs": probs} for probs, _ in cases]
    )
    result_df = score_log_df.select(
        scores.fraud_probability("class_probs").alias("score")
    )
    assert collect_tuples(result_df) == [(score,) for _, score in cases]
