"""Tests for model training, explainability, storage and serving, evaluated on held-out data."""

import math
import os
import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark import SparkContext
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardsift import schemas
from cardsift.functions.features import FEATURES, NUMERIC_FEATURES
from cardsift.models import explain, scoring, training
from cardsift.models.registry import Registry
from cardsift.operators import encoding, events, parity, splits
from cardsift.plans import release
from cardsift.queries import inputs, training_sql
from cardsift.queries.training import boosted_early_stopping
from cardsift.session import setting
from cardsift.sources import tables
from cardsift.sources.datasets import read_table, stream_table
from cardsift.sources.json_files import read_scoring_json
from cardsift.streaming import drills
from cardsift.streaming.live import start_live_ingest
from cardsift.streaming.runner import Run
from cardsift.streaming.scoring import start_replies
from tests.builders import NOW, make_df, make_request, make_transaction
from tests.comparing import assert_same_result, sorted_rows, records, collect_tuples


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return inputs.materialize_silver(spark, data_dir)


@pytest.fixture(scope="module")
def data(history):
    return training.training_set(history)


@pytest.fixture(scope="module")
def logistic(data):
    return training.train_logistic(data)


@pytest.fixture(scope="module")
def boosted(data):
    return training.train_boosted(data)


@pytest.fixture(scope="module")
def registry(spark, boosted, tmp_path_factory):
    model_registry = Registry(spark, tmp_path_factory.mktemp("models"))
    model_registry.export(boosted)
    return model_registry


def collect_fraud_scores(spark, model, rows):
    return [
        row["fraud_score"]
        for row in records(model.score(make_df(spark, schemas.SILVER, rows)))
    ]


def test_both_models_detect_fraud_in_held_out_data(
    spark, data_dir, data, logistic, boosted
):
    holdout_df = scoring.valid_holdout(
        read_table(spark, data_dir, "holdout_transactions")
    )
    for df in (data.held_out, holdout_df):
        report = records(scoring.compare_models([logistic, boosted], df))
        assert [row["model_name"] for row in report] == ["boosted", "logistic"]
        for row in report:
            assert row["roc_auc"] >= 0.85 and row["recall"] >= 0.6
            assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == df.count()


def test_training_uses_full_split_with_balanced_class_weights(data, duck):
    split_df = data.rows.select("transaction_id", "transaction_ts", "is_fraud", "split")
    assert_same_result(split_df, duck.sql(training_sql.TEMPORAL_SPLIT))
    weights_df = data.rows.filter("split = 'train'").groupBy("is_fraud").sum("weight")
    assert [total for _, total in collect_tuples(weights_df)] == pytest.approx(
        [data.train_rows / 2] * 2
    )


def test_scoring_depends_only_on_model_inputs_and_handles_edge_cases(
    spark, logistic, boosted
):
    equivalent_rows = [
        make_transaction(),
        make_transaction(None, is_fraud=1, card_id="9", customer_state=None),
    ]
    edge_cases = [
        {"category": None},
        {"category": "crypto"},
        {"city_pop": None},
        {"amount": 1e300},
    ]
    for model in (logistic, boosted):
        scores = collect_fraud_scores(
            spark,
            model,
            equivalent_rows + [make_transaction(**case) for case in edge_cases],
        )
        assert all(0 <= score <= 1 for score in scores)
        assert scores[0] == scores[1] and scores[2] == scores[3]
        with setting(spark, "spark.sql.session.timeZone", "Pacific/Kiritimati"):
            assert collect_fraud_scores(spark, model, equivalent_rows) == scores[:2]


def test_scoring_works_in_session_with_observed_metrics(spark, logistic):
    observation = Observation()
    spark.range(1).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 1}
    df = make_df(spark, schemas.SILVER, [make_transaction()]).repartition(2)
    assert len(records(logistic.score(df))) == 1


def make_purchase_history(count=400, **overrides):
    """Build hourly transactions, labelled as fraud if and only if the amount exceeds 85."""
    rng = random.Random(8)
    amounts = [rng.uniform(1, 100) for _ in range(count)]
    return [
        make_transaction(str(n), transaction_ts=NOW + timedelta(hours=n), **overrides)
        | {"amount": amount, "is_fraud": int(amount > 85)}
        for n, amount in enumerate(amounts)
    ]


def test_training_ignores_input_order_and_held_out_labels(spark):
    rows = make_purchase_history(category=None, city_pop=None)
    rows[0].update(amount=1e300, is_fraud=1)
    relabelled = rows[:320] + [
        row | {"is_fraud": 1 - row["is_fraud"]} for row in rows[320:]
    ]
    input_dfs = [
        make_df(spark, schemas.SILVER, variant) for variant in (rows, relabelled[::-1])
    ]
    training_sets = list(map(training.training_set, input_dfs))
    params = training.Boosting(
        max_trees=2, max_depth=2, min_progress=None, min_leaf_rows=16
    )
    for train in (
        training.train_logistic,
        lambda data: training.train_boosted(data, params),
    ):
        scores, relabelled_scores = (
            collect_fraud_scores(spark, train(data), rows[320:])
            for data in training_sets
        )
        assert scores == relabelled_scores
        correct_count = sum(
            (score >= 0.5) == row["is_fraud"] for score, row in zip(scores, rows[320:])
        )
        assert correct_count >= 64


@pytest.mark.parametrize("count", [0, 10])
def test_training_set_requires_both_classes(spark, count):
    rows = [
        row | {"is_fraud": int(n >= 8)}
        for n, row in enumerate(make_purchase_history(count))
    ]
    with pytest.raises(ValueError, match="both frauds and honest"):
        training.training_set(make_df(spark, schemas.SILVER, rows))


def test_each_training_category_has_unique_index(spark, monkeypatch):
    categories = [None, "", "__unknown", *(f"c{n}" for n in range(297))]
    rows = [
        row | {"category": categories[n % 300]}
        for n, row in enumerate(make_purchase_history(3000))
    ]
    for row in rows[1:2400:400]:
        row.update(category="rare", amount=10.0, is_fraud=1)
    history_df = make_df(spark, schemas.SILVER, rows)
    data = training.training_set(history_df)
    vocabulary_df = encoding.category_vocabulary(data.rows.filter("split = 'train'"))
    assert sorted(collect_tuples(vocabulary_df)) == [
        (name, n) for n, name in enumerate(data.categories)
    ]
    assert len(data.categories) == 300

    test_rows = [
        make_transaction(category=c, amount=10.0, transaction_ts=NOW)
        for c in ("rare", "new")
    ]
    params = training.Boosting(max_trees=1, max_depth=2, min_leaf_rows=2, bins=8)
    for model in (training.train_logistic(data), training.train_boosted(data, params)):
        rare_score, unseen_score = collect_fraud_scores(spark, model, test_rows)
        assert rare_score > 0.5 > unseen_score

    monkeypatch.setattr(encoding, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        training.training_set(history_df)


def test_models_meet_metric_thresholds_on_larger_dataset_regardless_of_parallelism(
    spark, monkeypatch
):
    history_df = inputs.materialize_silver(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    scores = []
    for parallelism in (2, 400):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        data = training.training_set(history_df.repartition(min(parallelism, 5)))
        boosted = training.train_boosted(data)
        scores.append(
            sorted_rows(
                boosted.score(data.held_out).select("transaction_id", "fraud_score")
            )
        )
    assert scores[0] == scores[1]
    models = [training.train_logistic(data), boosted]
    for row in records(scoring.compare_models(models, data.held_out)):
        assert row["roc_auc"] >= 0.9 and row["recall"] >= 0.7


@pytest.mark.parametrize("amount", [90.0, 1e-12])
def test_logistic_weights_explain_differences_in_log_odds(spark, logistic, amount):
    report = records(explain.logistic_weights(spark, logistic))
    assert [row["place"] for row in report] == list(range(1, 9))
    magnitudes = [abs(row["weight"]) for row in report]
    assert magnitudes == sorted(magnitudes, reverse=True)

    weights = {row["feature"]: row["weight"] for row in report}
    rows = [
        make_transaction(),
        make_transaction(amount=amount, merchant_lat=30.9, transaction_ts=NOW),
    ]
    baseline, modified = records(
        encoding.feature_table(make_df(spark, schemas.SILVER, rows))
    )
    log_odds = [
        math.log(score / (1 - score))
        for score in collect_fraud_scores(spark, logistic, rows)
    ]
    expected_diff = sum(
        weights[name] * (modified[name] - baseline[name]) for name in NUMERIC_FEATURES
    )
    assert log_odds[1] - log_odds[0] == pytest.approx(expected_diff, abs=1e-3)


def test_feature_importance_accounts_for_every_split(spark, data, boosted):
    report = {
        row["feature"]: row
        for row in records(explain.feature_importance(spark, boosted))
    }
    assert set(report) == set(FEATURES)
    tree_dump = boosted.classifier.toDebugString
    for feature_index, column in enumerate(boosted.pipeline.stages[-2].getInputCols()):
        row = report[
            column.removeprefix("f_").removeprefix("adapted_").removesuffix("_index")
        ]
        assert row["split_count"] == tree_dump.count(f"If (feature {feature_index} ")
        assert (
            2 <= row["cover"] <= data.train_rows
            if row["split_count"]
            else row["cover"] == 0
        )
    assert report["category"]["gain"] > 0
    assert min(report, key=lambda name: report[name]["place"]) in (
        "amount",
        "log_amount",
    )


def test_boosting_loss_curve_matches_early_stopping_criterion(
    spark, data_dir, data, boosted
):
    *kept_rounds, rejected_round = records(boosted_early_stopping(spark, data_dir))
    assert [row["trees"] for row in kept_rounds] == list(
        range(1, boosted.classifier.getNumTrees + 1)
    )
    assert kept_rounds[-1]["stops_here"] and not rejected_round["kept"]
    assert all(row["improvement"] >= 0.01 * row["eval_loss"] for row in kept_rounds[1:])
    assert rejected_round["improvement"] < 0.01 * rejected_round["eval_loss"]

    loss_expr = "sum(-weight * ln(if(is_fraud = 1, fraud_score, 1 - fraud_score))) / sum(weight)"
    [(expected,)] = collect_tuples(
        boosted.score(data.rows.filter("split = 'eval'")).selectExpr(loss_expr)
    )
    assert kept_rounds[-1]["eval_loss"] == pytest.approx(expected)


def test_registry_skips_incomplete_exports(spark, tmp_path, data, logistic, boosted):
    registry = Registry(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        registry.load()
    assert [registry.export(model) for model in (logistic, boosted)] == [1, 2]
    assert registry.manifest(2)["inputs"] == list(schemas.MODEL_INPUTS)
    (tmp_path / "v10").mkdir()
    latest = registry.load()
    assert latest.name == "boosted v2"
    assert sorted_rows(latest.score(data.held_out)) == sorted_rows(
        boosted.score(data.held_out)
    )

    next(tmp_path.glob("v2/pipeline/stages/*GBT*/data/part-*")).write_bytes(b"cut")
    with pytest.raises(FileNotFoundError, match="version 2"):
        registry.load(2)
    fallback = registry.load()
    assert fallback.name == "logistic v1"
    assert sorted_rows(fallback.score(data.held_out)) == sorted_rows(
        logistic.score(data.held_out)
    )


def test_equivalent_request_formats_match_transaction_score(spark, boosted):
    bodies = [
        make_request(),
        make_request(
            transaction_ts="2020-03-01T07:00-03:00",
            amount="12.50",
            city_pop=1000.0,
            x=[],
        ),
        make_request(transaction_id="echoed", amount=0),
        None,
    ]
    requests_df = make_df(
        spark, schemas.REQUESTS, [(n, NOW, body) for n, body in enumerate(bodies)]
    )
    score = round(collect_fraud_scores(spark, boosted, [make_transaction()])[0], 6)
    assert collect_tuples(
        scoring.answer_requests(replace(boosted, version=3), requests_df)
    ) == [
        (0, None, "scored", None, score, 3),
        (1, None, "scored", None, score, 3),
        (2, "echoed", "rejected", "amount", None, None),
        (3, None, "rejected", "invalid_json", None, None),
    ]


def test_scoring_stream_matches_batch_after_restart(spark, data_dir, lake, registry):
    requests_df = read_table(spark, data_dir, "score_requests")
    replies_table = lake.table(tables.REPLIES)
    drills.run_with_restart(
        lambda df, run_config: start_replies(df, registry, replies_table, run_config),
        requests_df,
        lake.root,
    )
    batch_df = release.score_requests(
        str(registry.folder), requests_df, f"{lake.root}/replies"
    )
    assert batch_df.count() == requests_df.count()
    assert_same_result(replies_table.read(), batch_df)


def test_streaming_event_scores_match_batch(spark, data_dir, lake, registry, boosted):
    messages_df = stream_table(spark, data_dir, "broker_messages")
    run_config = Run(f"{lake.root}/progress")
    start_live_ingest(
        messages_df, lake, run_config, model=registry.load()
    ).awaitTermination()

    cleaned_df = events.clean_events(read_table(spark, data_dir, "broker_messages"))
    expected_df = scoring.score_events(
        replace(boosted, version=1), events.accepted_rows(cleaned_df)
    )
    assert_same_result(lake.table(tables.SCORED_LIVE).read(), expected_df)
    assert expected_df.filter("fraud_score IS NULL OR isnan(fraud_score)").isEmpty()
    assert (
        lake.table(tables.ERRORS).read().count()
        == events.dead_letters(cleaned_df).count()
    )


def test_top_scored_transactions_are_ranked_by_fraud_score(history, boosted):
    validation_df = splits.validation_window(history)
    scored_rows = records(
        boosted.score(validation_df).filter("transaction_id IS NOT NULL")
    )
    top_rows = sorted(
        scored_rows, key=lambda row: (-row["fraud_score"], row["transaction_id"])
    )[:20]
    actual_df = scoring.top_scored_transactions(boosted, validation_df).select(
        "place", "transaction_id", "hit"
    )
    assert collect_tuples(actual_df) == [
        (rank, row["transaction_id"], row["is_fraud"] == 1)
        for rank, row in enumerate(top_rows, 1)
    ]
    assert sum(row["is_fraud"] for row in top_rows) >= 5


def test_release_checks_pass_only_for_matching_model(
    spark, tmp_path, duck, history, registry, boosted, logistic
):
    path = str(tmp_path / "golden")
    release.export_golden_sample(boosted, history, path)
    golden_df = read_scoring_json(spark, path, scoring.GOLDEN_SAMPLE)
    features_df = golden_df.selectExpr(
        "transaction_id", *(f"f_{name} AS {name}" for name in FEATURES)
    )
    assert_same_result(
        features_df,
        duck.sql(training_sql.select_features(training_sql.BALANCED_SAMPLE)),
    )

    def get_failed_checks(checks_df):
        return [row["check_name"] for row in records(checks_df) if not row["passed"]]

    def get_rescore_failures(model, sample_df):
        return get_failed_checks(
            parity.golden_sample_gate(
                scoring.rescore(model, sample_df), expected_rows=50
            )
        )

    assert (
        get_failed_checks(release.run_release_checks(spark, str(registry.folder), path))
        == []
    )
    assert get_rescore_failures(logistic, golden_df) == ["score_mismatches"]
    shifted_df = golden_df.withColumn("f_hour", col("f_hour") + 3)
    assert get_rescore_failures(boosted, shifted_df) == ["feature_mismatches"]
    non_fraud_df = golden_df.filter("is_fraud = 0")
    assert get_rescore_failures(boosted, non_fraud_df.union(non_fraud_df)) == [
        "distinct_ids",
        "classes",
    ]


def test_only_missing_time_zone_changes_scores_silently(data, boosted):
    report = records(scoring.score_time_formats(boosted, data.held_out))
    formats = {row.pop("format_name"): row for row in report}
    utc_word = formats.pop("utc_word")
    no_zone = formats.pop("local_no_zone")
    assert (
        utc_word["accepted"],
        utc_word["max_score_difference"],
        utc_word["usable"],
    ) == (0, None, False)
    assert (
        no_zone["hour_changed"] == no_zone["row_count"] > no_zone["night_changed"] > 0
    )
    assert no_zone["usable"] is False
    assert [
        (row["max_score_difference"], row["usable"]) for row in formats.values()
    ] == [(0, True)] * 5
