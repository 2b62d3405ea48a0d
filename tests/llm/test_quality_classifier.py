"""Tests for score shrinkage towards host and corpus priors, and for classifier edge cases."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from cardsift.llm import quality_classifier
from tests.comparing import records, collect_tuples
from tests.llm.texts import EDGE_CASE_ROWS, labels, make_random_words, table


def run_pooling(spark, rows: list[tuple]) -> list[dict]:
    columns = dict(zip(["host", "path", "text_score"], zip(*rows)))
    return records(
        quality_classifier.pool_scores(spark.createDataFrame(pa.table(columns)))
    )


def test_borderline_score_shifts_towards_site_prior_by_sample_size(spark, either_join):
    rng = random.Random(8)
    sites = {
        ("good", "a"): (300, 0.9),
        ("good", "spam"): (200, 0.2),
        ("good", "new"): (0, 0),
        ("bad", "a"): (300, 0.05),
        ("bad", "b"): (300, 0.1),
        ("bad", "new"): (0, 0),
        ("sparse", "a"): (1, 0.0),
        ("unknown", "a"): (0, 0),
    }
    rows = [(*site, 0.5) for site in sites]
    for site, (count, positive_rate) in sites.items():
        rows += [
            (*site, 0.99 if rng.random() < positive_rate else 0.01)
            for _ in range(count)
        ]
    borderline_rows = {
        (r["host"], r["path"]): r
        for r in run_pooling(spark, rows)
        if r["text_score"] == 0.5
    }
    scores = {site: row["score"] for site, row in borderline_rows.items()}

    assert scores["bad", "a"] < scores["sparse", "a"] < 0.5
    assert scores["good", "a"] > scores["good", "new"] > 0.5
    assert scores["bad", "new"] < 0.5 and scores["good", "spam"] < 0.5
    assert scores["unknown", "a"] == pytest.approx(0.5)
    corpus_mean = sum(row[2] for row in rows) / len(rows)
    assert borderline_rows["unknown", "a"]["path_prior"] == pytest.approx(corpus_mean)
    assert (
        borderline_rows["good", "new"]["path_prior"]
        == borderline_rows["good", "new"]["host_prior"]
    )


def test_identical_site_distributions_leave_scores_unchanged(spark):
    rows = [
        (host, path, score)
        for host in "abc"
        for path in "xy"
        for score in (0.2, 0.7, 0.9)
    ]
    assert all(
        row["score"] == pytest.approx(row["text_score"])
        for row in run_pooling(spark, rows)
    )


def test_rejects_unlabelled_low_quality_docs_and_scores_edge_cases(spark):
    rng = random.Random(9)
    rows = [
        (n, (" $$$ " if n % 4 == 0 else " ").join(make_random_words(rng, 60)))
        for n in range(200)
    ]
    docs = table(spark, rows + EDGE_CASE_ROWS)
    train_labels = labels(spark, "quality", {n: min(n % 4, 1) for n in range(99)})
    model = quality_classifier.train(docs, train_labels)
    host = when(col("doc_id") % 3 > 0, col("doc_id") % 3)
    predictions = records(quality_classifier.classify(docs, model, host, lit(None)))

    assert len(predictions) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    accepted_ids = {row["doc_id"] for row in predictions if row["kept"]}
    assert accepted_ids & {*range(200), 900, 901, 902} == {
        n for n in range(200) if n % 4
    }


def test_train_and_classify_handle_empty_input(spark):
    model = quality_classifier.train(table(spark, []), labels(spark, "quality", {}))
    assert model.probabilities(pa.array(["some words"])) == pytest.approx(0.5)
    assert (
        quality_classifier.classify(table(spark, []), model, lit(""), lit("")).count()
        == 0
    )


def test_extracts_host_and_first_path_segment_from_url(spark):
    urls = [
        "https://WWW.Example.org/en/1/?x=/y/",
        "http://a.example.com/page",
        "no url",
        None,
    ]
    urls_df = spark.createDataFrame(pa.table({"url": urls}))
    assert collect_tuples(
        urls_df.select(*quality_classifier.extract_host_and_path(col("url")))
    ) == [
        ("example.org", "en"),
        ("a.example.com", ""),
        (None, None),
        (None, None),
    ]
