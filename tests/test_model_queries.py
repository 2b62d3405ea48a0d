"""Tests for queries that train models, on synthetic data with a known pattern and edge cases."""

import random
from datetime import datetime, timedelta

import pytest

from cardsift.functions.features import FEATURES
from cardsift.models import training as learners
from cardsift.queries import (
    inputs,
    live_sql,
    serving,
    serving_sql,
    training,
    training_sql,
)
from cardsift.sources.datasets import TABLES
from tests.builders import NOW, make_event, make_df, make_message, record, make_request
from tests.comparing import (
    assert_same_result,
    sorted_rows,
    connect_duckdb,
    records,
    collect_tuples,
)

EDGE_CASE_OVERRIDES = [
    {"category": None},
    {"category": ""},
    {"city_pop": "?"},
    {"amt": "NaN"},
    {"trans_num": None},
]


def make_purchases(count: int, start: datetime) -> list[dict]:
    """Generate hourly purchases where every fifth is fraudulent and has a large amount."""
    rng = random.Random(count)
    rows = []
    for n in range(count):
        is_fraud = n % 5 == 0
        row = record(
            f"{start:%Y}-{n}",
            record_no=n,
            trans_date_trans_time=str(start + timedelta(hours=n)),
            amt=f"{rng.uniform(500, 900) if is_fraud else rng.uniform(1, 200):.2f}",
            category=rng.choice(["home", "travel"]),
            is_fraud=str(int(is_fraud)),
        )
        rows.append(row | (rng.choice(EDGE_CASE_OVERRIDES) if n % 13 == 0 else {}))
    return rows


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    history = make_purchases(900, datetime(2019, 1, 1))
    unseen_category_row = record(record_no=-1, category="crypto")
    request_bodies = [
        make_request(),
        make_request(amount=700),
        make_request(amount=0),
        "junk",
        None,
        make_request(),
    ]
    events = [
        make_event("a"),
        make_event("a"),
        make_event("b", amt="700", category="crypto", city_pop="0"),
        "",
    ]
    tables = {
        "bronze_transactions": history + history[:50],
        "holdout_transactions": [
            *make_purchases(200, datetime(2020, 1, 1)),
            unseen_category_row,
        ],
        "score_requests": [
            (n, NOW - timedelta(days=n), body) for n, body in enumerate(request_bodies)
        ],
        "broker_messages": [
            make_message(str(n), body) for n, body in enumerate(events)
        ],
    }
    folder = tmp_path_factory.mktemp("dataset")
    for name, schema in TABLES.items():
        make_df(spark, schema, tables.get(name, [])).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def statements(dataset):
    with connect_duckdb(dataset) as connection:
        yield connection


@pytest.fixture(scope="module", autouse=True)
def trained_once(spark, dataset):
    """Train each model once for the module. Training is deterministic, so queries can share it."""
    training_data = learners.training_set(inputs.materialize_silver(spark, dataset))
    logistic = learners.train_logistic(training_data)
    boosted = learners.train_boosted(training_data, learners.Boosting(min_leaf_rows=35))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(learners, "training_set", lambda _: training_data)
        patch.setattr(learners, "train_logistic", lambda _: logistic)
        patch.setattr(learners, "train_boosted", lambda _: boosted)
        yield


def assert_separates_frauds(rows: list[dict], score_col: str = "fraud_score") -> None:
    assert {row["is_fraud"] for row in rows} == {0, 1}
    assert all(
        0 <= row[score_col] <= 1 and (row[score_col] >= 0.5) == row["is_fraud"]
        for row in rows
    )


@pytest.mark.parametrize("query", [training.train_logistic, training.train_boosted])
def test_training_scores_exactly_the_eval_split(spark, dataset, statements, query):
    scored_df = query(spark, dataset)
    eval_split = statements.sql(training_sql.TEMPORAL_SPLIT).filter("split = 'eval'")
    assert_same_result(
        scored_df.drop("fraud_score"), eval_split.select("transaction_id, is_fraud")
    )
    assert_separates_frauds(records(scored_df))


def test_holdout_scoring(spark, dataset, statements):
    scored_df = training.holdout_scoring(spark, dataset)
    valid_records = statements.sql(
        "SELECT record_no FROM holdout_transactions WHERE amt <> 'NaN'"
    )
    assert_same_result(scored_df.select("record_no"), valid_records)
    assert_separates_frauds(records(scored_df))


@pytest.mark.parametrize(
    "query", [training.model_comparison, training.holdout_model_comparison]
)
def test_model_comparison(spark, dataset, query):
    report_df = query(spark, dataset).select("model_name", "fp", "fn", "f1", "roc_auc")
    assert collect_tuples(report_df) == [
        ("boosted", 0, 0, 1, 1),
        ("logistic", 0, 0, 1, 1),
    ]


def test_validation_decision_bands(spark, dataset):
    bands_df = training.validation_decision_bands(spark, dataset)
    fraud_counts = dict(collect_tuples(bands_df.select("band", "frauds")))
    assert (
        fraud_counts["block"] > fraud_counts["review"] == fraud_counts["approve"] == 0
    )


def test_predict_top_scored(spark, dataset):
    top_scored_df = training.predict_top_scored(spark, dataset).select(
        "place", "decision", "hit"
    )
    assert collect_tuples(top_scored_df) == [
        (rank, "FRAUD", True) for rank in range(1, 21)
    ]


def test_feature_importance_and_weights_identify_amount_as_predictor(spark, dataset):
    importance = records(training.feature_importance(spark, dataset))
    assert importance[0]["feature"] in ("amount", "log_amount")
    assert len(importance) == len(FEATURES)
    weights = dict(
        collect_tuples(training.logistic_weights(spark, dataset).drop("place"))
    )
    assert weights["amount"] > 0 and weights["distance_km"] == 0


def test_model_export_reload(spark, dataset):
    rows = records(serving.model_export_reload(spark, dataset))
    assert {(row["model_version"], row["agrees"]) for row in rows} == {(2, True)}
    assert all(row["fitted_score"] == row["reloaded_score"] for row in rows)


def test_batch_and_streaming_scoring_return_same_responses(spark, dataset, statements):
    responses_df = serving.score_requests_batch(spark, dataset)
    assert_same_result(serving.score_requests_stream(spark, dataset), responses_df)
    validation_df = responses_df.selectExpr(
        "request_id", "status = 'scored' AS accepted", "violations"
    )
    assert_same_result(validation_df, statements.sql(serving_sql.REQUEST_VALIDATE))
    scores = dict(collect_tuples(responses_df.select("request_id", "fraud_score")))
    assert scores[0] == scores[5] < 0.5 < scores[1]


def test_stream_score_events(spark, dataset, statements):
    scored_df = serving.stream_score_events(spark, dataset)
    cleaned_df = scored_df.drop("fraud_score", "decision", "model_version")
    assert_same_result(cleaned_df, statements.sql(live_sql.STREAM_INGEST))
    decisions_df = scored_df.select("transaction_id", "decision", "model_version")
    assert sorted_rows(decisions_df) == [
        ("a", "LEGIT", 1),
        ("a", "LEGIT", 1),
        ("b", "FRAUD", 1),
    ]


def test_live_ingest_job(spark, dataset):
    result_df = serving.live_ingest_job(spark, dataset)
    assert sorted_rows(result_df.drop("processed_at", "fraud_score")) == [
        ("0", "a", "stored", None, NOW, "LEGIT"),
        ("1", "a", "stored", None, NOW, "LEGIT"),
        ("2", "b", "stored", None, NOW, "FRAUD"),
        ("3", None, "invalid", "invalid_json", None, None),
    ]


def test_stored_model_report_matches_results_before_export(spark, dataset):
    rows = records(serving.stored_model_report(spark, dataset))
    values = {
        (row["model_name"], row["section"], row["item"]): row["value"] for row in rows
    }
    assert len(values) == len(rows) == 2 * (11 + 20) + 8 + 3 * 9
    assert {(row["model_version"], row["model_name"]) for row in rows} == {
        (1, "logistic"),
        (2, "boosted"),
    }
    for row in records(training.model_comparison(spark, dataset)):
        model_name = row.pop("model_name")
        assert row == {metric: values[model_name, "metric", metric] for metric in row}
    for feature, _, weight in collect_tuples(training.logistic_weights(spark, dataset)):
        assert values["logistic", "weight", feature] == weight
    for feature, _, *importances in collect_tuples(
        training.feature_importance(spark, dataset)
    ):
        assert [
            values["boosted", m, feature] for m in ("gain", "split_count", "cover")
        ] == importances
    for row in records(training.predict_top_scored(spark, dataset)):
        assert values["boosted", "top", str(row["place"])] == row["fraud_score"]


def test_golden_sample_export(spark, dataset, statements):
    golden_df = serving.golden_sample_export(spark, dataset)
    expected = statements.sql(training_sql.BALANCED_SAMPLE).select(
        "* EXCLUDE (place) REPLACE"
        " (transaction_ts::VARCHAR AS transaction_ts, customer_dob::VARCHAR AS customer_dob)"
    )
    assert_same_result(golden_df.select(*expected.columns), expected)
    assert_separates_frauds(records(golden_df), "reference_score")


def test_serving_parity_gate(spark, dataset):
    assert (
        collect_tuples(serving.serving_parity_gate(spark, dataset).select("passed"))
        == [(True,)] * 6
    )


def test_timestamp_format_probe(spark, dataset, statements):
    row_count = len(statements.sql(training_sql.VALIDATION_WINDOW))
    report_df = serving.timestamp_format_probe(spark, dataset)
    failing_formats_df = report_df.filter("accepted != row_count OR hour_changed > 0")
    assert [row[:4] for row in sorted_rows(failing_formats_df)] == [
        ("local_no_zone", row_count, row_count, row_count),
        ("utc_word", row_count, 0, 0),
    ]
