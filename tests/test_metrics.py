"""Tests for model metrics against reference implementations, and for score and feature parity."""

import math
import random
from datetime import timedelta

import pytest

from cardsift import schemas
from cardsift.operators import encoding, feedback, gates, metrics, parity
from tests.builders import NOW, make_df, make_transaction
from tests.comparing import sorted_rows, records, collect_tuples

SCORED_SCHEMA = "model_name string, fraud_score double, is_fraud long"


@pytest.fixture(scope="module")
def scores():
    """Return (score, label) pairs for two models, each with a third of its scores tied at 0.5."""
    rng = random.Random(6)

    def sample_row(n):
        label = int(rng.random() < 0.2)
        return 0.5 if n % 3 == 0 else round(rng.betavariate(1 + 2 * label, 2), 3), label

    return {
        model: [sample_row(n) for n in range(size)]
        for model, size in (("a", 900), ("b", 300))
    }


@pytest.fixture
def scored(spark, scores, many_partitions):
    return make_df(
        spark,
        SCORED_SCHEMA,
        [(model, *row) for model, rows in scores.items() for row in rows],
    )


def reference_threshold_curve(rows):
    positives, negatives = (
        [score for score, label in rows if label == target] for target in (1, 0)
    )
    for threshold in sorted({score for score, _ in rows}):
        tp, fp = (
            sum(score >= threshold for score in class_scores)
            for class_scores in (positives, negatives)
        )
        yield threshold, tp, fp, tp / len(positives), fp / len(negatives)


def test_roc_curve(scored, scores):
    expected = [
        (model, *point)
        for model, rows in scores.items()
        for point in reference_threshold_curve(rows)
    ]
    assert sorted_rows(metrics.roc_curve(scored)) == sorted_rows(expected)


def test_auc_matches_pairwise_definition(scored, scores):
    for result in records(metrics.evaluate(scored)):
        rows = scores[result["model_name"]]
        positives, negatives = (
            [score for score, label in rows if label == target] for target in (1, 0)
        )
        u_statistic = sum(
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        )
        assert result["roc_auc"] == pytest.approx(
            u_statistic / len(positives) / len(negatives), abs=1e-15
        )
        assert result["tp"] == sum(score >= 0.5 for score in positives)
        assert result["tn"] == sum(score < 0.5 for score in negatives)


@pytest.mark.parametrize("limits", [(0.01, 0.05), (0.3, 0.1), (-1, 0.3)])
def test_decision_bands(scored, scores, limits):
    expected = []
    for model, rows in scores.items():
        block_threshold, review_threshold = (
            min(
                (
                    point[0]
                    for point in reference_threshold_curve(rows)
                    if point[4] <= max_fpr
                ),
                default=None,
            )
            for max_fpr in limits
        )
        for band, min_score in (
            ("block", block_threshold),
            ("review", review_threshold),
            ("approve", 0.0),
        ):
            band_rows = [
                row for row in rows if min_score is not None and row[0] >= min_score
            ]
            rows = [row for row in rows if row not in band_rows]
            expected.append(
                (
                    model,
                    band,
                    min_score,
                    len(band_rows),
                    sum(label for _, label in band_rows),
                )
            )
    assert sorted_rows(metrics.decision_bands(scored, *limits)) == sorted_rows(expected)


def test_metrics_with_no_positive_labels(spark):
    scored_df = make_df(spark, SCORED_SCHEMA, [("m", 0.1, 0)])
    assert collect_tuples(metrics.evaluate(scored_df).select(*metrics.METRICS)) == [
        (None,) * 4 + (1.0,)
    ]
    assert sorted_rows(metrics.confusion_matrix(scored_df)) == [
        ("m", 0, 1, 0),
        ("m", 1, 0, 0),
    ]


def score_log(spark, *responses):
    rows = [
        (
            index,
            transaction_id,
            model,
            backend,
            [("1", score)],
            NOW + timedelta(seconds=seconds),
        )
        for index, (transaction_id, model, backend, score, seconds) in enumerate(
            responses
        )
    ]
    return make_df(spark, schemas.SCORE_LOG, rows * 2)


def test_decisions_use_latest_response_and_keep_unlabelled_transactions(spark):
    log_df = score_log(
        spark,
        ("edge", "m", "warehouse", 0.30, 1),
        ("edge", "m", "warehouse", 0.10, 0),
        ("edge", "m", "embedded", 0.10, 2),
        ("spoilt", "m", "warehouse", 0.90, 0),
        ("spoilt", "m", "warehouse", math.nan, 0),
        ("waiting", "m", "warehouse", 0.90, 0),
        (None, "m", "warehouse", 0.90, 0),
    )
    labels_df = make_df(spark, schemas.LABELS, [("edge", 1, NOW), ("spoilt", 1, NOW)])
    decisions_df = feedback.build_decisions(
        feedback.latest_served_scores(log_df), labels_df
    )
    assert sorted_rows(decisions_df.select("transaction_id", "decision", "hit")) == [
        ("edge", "FRAUD", True),
        ("waiting", "FRAUD", None),
    ]
    assert collect_tuples(feedback.daily_metrics(decisions_df)) == [
        ("m", NOW.date(), 2, 2, 1, 1, 1, 0, 1, 1)
    ]


def test_score_parity_with_matching_and_mismatched_backends(spark):
    backend_scores = {
        ("a", "same"): (0.5, 0.5),
        ("b", "same"): (0.75, 0.75),
        ("a", "off"): (0.25, 0.5),
        ("b", "off"): (0.75, 0.75),
        ("c", "off"): (0.75, 2.0),
        ("d", "off"): (0.75,),
    }
    responses = [
        (*key, backend, score, 0)
        for key, pair in backend_scores.items()
        for backend, score in zip(("warehouse", "embedded"), pair)
    ]
    pairs_df = parity.pair_backends(
        score_log(spark, *responses, ("z", "same", "other", 0.1, 0))
    )
    assert sorted_rows(parity.score_parity(pairs_df)) == [
        ("off", 4, 3, 1, 1, 0.25, 1, False),
        ("same", 2, 2, 0, 0, 0.0, 0, True),
    ]
    assert [
        row[:4] for row in sorted_rows(parity.worst_mismatches(pairs_df, largest=1))
    ] == [
        ("off", "by_score", 1, "a"),
        ("off", "largest", 1, "a"),
        ("same", "by_score", 1, "b"),
        ("same", "by_score", 2, "a"),
        ("same", "largest", 1, "a"),
    ]


def test_feature_parity_detects_training_serving_skew(spark):
    computed_df = encoding.feature_table(
        make_df(spark, schemas.LIVE, [make_transaction(city_pop=None)])
    )
    [features] = records(computed_df.drop("transaction_id"))
    matching_row = {f"f_{name}": value for name, value in features.items()}
    matching_row |= {
        "transaction_id": "t1",
        "f_is_night": "False",
        "f_amount": 12.5000001,
    }

    def build_parity_report(*row_overrides):
        logged_df = make_df(
            spark,
            schemas.FEATURE_LOG,
            [matching_row | overrides for overrides in row_overrides],
        )
        return parity.feature_parity(logged_df, computed_df)

    assert gates.evaluate_gate(
        "features", parity.feature_parity_gate(build_parity_report({}))
    )
    unmatched_report_df = build_parity_report({}, {"transaction_id": None})
    assert not gates.evaluate_gate(
        "features", parity.feature_parity_gate(unmatched_report_df)
    )

    skew_report_df = build_parity_report(
        *[{"f_hour": 7}] * 2,
        {"f_category": "HOME", "f_is_night": "false "},
        {
            "f_log_amount": math.nan,
            "f_distance_km": None,
            "f_city_pop": 5,
            "f_age": -(2**63),
        },
    )
    assert sorted_rows(
        skew_report_df.select("feature", "mismatches", "max_difference")
    ) == [
        ("age", 1, 2.0**63),
        ("amount", 0, 0.0),
        ("category", 1, None),
        ("city_pop", 1, None),
        ("day_of_week", 0, 0.0),
        ("distance_km", 1, 0.0),
        ("hour", 2, 3.0),
        ("is_night", 1, None),
        ("log_amount", 1, 0.0),
    ]
