"""Compare operators that need a total order against plain Python on skewed, partitioned data."""

import math
import random
from datetime import timedelta
from hashlib import md5

import pytest

from cardsift import schemas
from cardsift.operators import encoding, replay, splits
from cardsift.operators.ranking import with_row_index
from tests.builders import NOW, make_df, make_transaction
from tests.comparing import sorted_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


def history(count: int) -> list[dict]:
    """Build shuffled transactions, a third of which share the timestamp at the 80/20 split."""
    rng = random.Random(count)
    txn_ids = [None, "", "É", "Z", *(f"id{n}" for n in range(count))][:count]
    hours = [70 if n % 3 == 0 else rng.randrange(80) for n in range(count)]
    rows = [
        make_transaction(
            txn_id, transaction_ts=NOW + timedelta(hours=hour), is_fraud=int(n % 7 == 0)
        )
        for n, (txn_id, hour) in enumerate(zip(txn_ids, hours))
    ]
    return rng.sample(rows, count)


def by_time_and_id(row: dict) -> tuple:
    return (
        row["transaction_ts"],
        row["transaction_id"] is not None,
        row["transaction_id"],
    )


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_row_indexes_are_contiguous(spark, count):
    numbers = random.Random(4).sample(range(-(2**40), 2**40), count)
    indexed_df = with_row_index(
        make_df(spark, "n long", [(n,) for n in numbers]), ["n"]
    )
    assert sorted(collect_tuples(indexed_df)) == [
        (n, index) for index, n in enumerate(sorted(numbers))
    ]


@pytest.mark.parametrize(
    "count, top_limit", [(0, 999), (1, 999), (5, 999), (303, 999), (303, 0)]
)
def test_temporal_split_and_validation_window_are_exact(
    spark, monkeypatch, count, top_limit
):
    monkeypatch.setattr(splits, "MAX_TOP_POSITION", top_limit)
    rows = history(count)
    ordered_rows = sorted(rows, key=by_time_and_id)
    df = make_df(spark, schemas.ML_INPUT, rows)

    expected_splits = [
        (row["transaction_id"], "eval" if 5 * rank > 4 * count else "train")
        for rank, row in enumerate(ordered_rows, 1)
    ]
    assert sorted_rows(
        splits.temporal_split(df).select("transaction_id", "split")
    ) == sorted_rows(expected_splits)

    timestamps = [row["transaction_ts"] for row in ordered_rows]
    expected_rows = [
        row
        for row in rows
        if row["transaction_ts"] >= timestamps[math.ceil(4 * count / 5) - 1]
    ]
    validation_df = splits.validation_window(df).select("transaction_id")
    assert sorted_rows(validation_df) == sorted_rows(
        [(row["transaction_id"],) for row in expected_rows]
    )


def test_class_weights_balance_observed_classes(spark):
    def compute_weights(*labels):
        return sorted_rows(
            splits.class_weights(
                make_df(spark, "is_fraud long", [(n,) for n in labels])
            )
        )

    assert compute_weights(0, 0, 0, 0, 1) == [(0, 4, 0.625), (1, 1, 2.5)]
    assert compute_weights(0) == [(0, 1, 0.5)]
    assert compute_weights() == []


def test_balanced_sample_selects_lowest_hashes_per_class(spark):
    rows = history(100)
    expected = []
    for label in (0, 1):
        txn_ids = {
            row["transaction_id"] for row in rows if row["is_fraud"] == label
        } - {None}
        sampled_ids = sorted(
            txn_ids, key=lambda txn_id: md5(txn_id.encode()).hexdigest()
        )[:25]
        expected += [
            (txn_id, label, rank) for rank, txn_id in enumerate(sampled_ids, 1)
        ]
    sample_df = splits.balanced_sample(make_df(spark, schemas.ML_INPUT, rows))
    assert sorted_rows(
        sample_df.select("transaction_id", "is_fraud", "place")
    ) == sorted_rows(expected)


@pytest.mark.parametrize("count", [1, 3])
def test_consecutive_loads_contain_each_row_exactly_once(spark, count):
    df = make_df(
        spark, schemas.ML_INPUT, [*history(50), make_transaction(transaction_ts=None)]
    )
    loads = [
        collect_tuples(load_df)
        for load_df in splits.split_into_loads(df, "transaction_ts", count)
    ]
    assert len(loads) == count and all(loads)
    assert sorted_rows([row for load in loads for row in load]) == sorted_rows(df)


@pytest.mark.parametrize("broadcast_limit", [encoding.MAX_BROADCAST_BYTES, 0])
def test_out_of_vocabulary_categories_are_encoded_as_null(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(encoding, "MAX_BROADCAST_BYTES", broadcast_limit)
    train_categories = ["home"] * 60 + ["", "Home", "ü", None]
    rows = [
        make_transaction(str(n), category=c)
        for n, c in enumerate([*train_categories, "unseen"])
    ]
    vocabulary_df = encoding.category_vocabulary(
        make_df(spark, schemas.ML_INPUT, rows[:-1])
    )
    encoded_df = encoding.encode_categoricals(
        make_df(spark, schemas.ML_INPUT, rows), vocabulary_df
    )

    category_to_index = {"": 0, "Home": 1, "home": 2, "ü": 3}
    assert sorted_rows(encoded_df) == sorted_rows(
        [
            (
                row["transaction_id"],
                row["category"],
                category_to_index.get(row["category"]),
                0,
            )
            for row in rows
        ]
    )


def make_numbered_df(spark, rows):
    return make_df(spark, "record_no long, trans_date_trans_time string", rows)


def make_boundary_records() -> list[tuple]:
    """Build records numbered around each signed power of two, including the int64 min and max."""
    rng = random.Random(5)
    numbers = {
        sign * 2**bit + offset
        for sign in (1, -1)
        for bit in range(63)
        for offset in (-1, 0, 1)
    }
    numbers |= {-(2**63), 2**63 - 1}
    return [(n, rng.choice([None, "", "1", "10", "2", "é"])) for n in sorted(numbers)]


@pytest.mark.parametrize(
    "rows", [[], [(7, None)], [(1, "3"), (5, "1"), (6, "2")], make_boundary_records()]
)
def test_order_audit_compares_consecutive_records(spark, rows):
    timestamps = [ts for _, ts in rows]
    out_of_order_count = sum(
        (curr or "") < (prev or "") for prev, curr in zip(timestamps, timestamps[1:])
    )
    endpoints = (timestamps[0], timestamps[-1]) if rows else (None, None)
    audit_df = replay.audit_record_order(make_numbered_df(spark, rows[::-1]))
    assert collect_tuples(audit_df) == [(len(rows), out_of_order_count, *endpoints)]


def test_slices_cover_all_records_in_order(spark):
    rows = make_boundary_records()
    df = make_numbered_df(spark, rows[::-1])
    slices = {start: rows[start : start + 100] for start in range(0, len(rows), 100)}
    assert sorted(collect_tuples(replay.plan_slices(df, 100))) == [
        (
            start,
            len(chunk),
            start + len(chunk),
            chunk[0][0],
            chunk[-1][0],
            chunk[0][1],
            chunk[-1][1],
        )
        for start, chunk in slices.items()
    ]
    assert sorted_rows(replay.select_slice(df, 300, 100)) == sorted_rows(slices[300])
    assert replay.select_slice(df, 400, 100).isEmpty()
