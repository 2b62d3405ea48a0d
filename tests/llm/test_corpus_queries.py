"""End-to-end corpus report tests, checked against reference SQL where possible, else labels."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardsift.llm import corpus, queries, queries_sql
from tests.comparing import assert_same_result, records, collect_tuples


@pytest.fixture(scope="module")
def tables(data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        yield connection


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["benchmark_overlap", "near_duplicate_groups"],
)
def test_report_matches_reference_sql(spark, data_dir, tables, query, statement):
    expected = tables.sql(statement)
    assert_same_result(query(spark, data_dir).select(*expected.columns), expected)


def test_language_model_scores_match_word_baseline(spark, data_dir, tables):
    baseline = tables.sql(queries_sql.WORD_BASELINE)
    actual = sorted(
        collect_tuples(
            queries.language_model_scores(spark, data_dir).select(*baseline.columns)
        )
    )
    expected = sorted(baseline.fetchall())
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


def test_credential_spans_counts_and_hashes_strong_matches(spark, data_dir, tables):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    rules += [("hex", "[0-9a-f]+", 0, 24)]
    texts = dict(
        tables.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )
    rows = records(queries.credential_spans(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    assert any(row["spans"] for row in rows)
    for row in rows:
        spans = sorted(
            (match.start(), rank, f"{name}:{match.start()}:{match.end()}")
            for rank, (name, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, texts[row["doc_id"]])
            if len(match[group]) >= min_length
        )
        expected_spans, ranks = [span for _, _, span in spans], [
            rank for _, rank, _ in spans
        ]
        assert [row[f"n_{name}"] for name, *_ in rules] == [
            ranks.count(n) for n in range(3)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(","))


def test_piece_ids_match_sentencepiece(spark, data_dir, tables):
    tokenizer = SentencePieceProcessor(
        model_file=corpus.resolve_tokenizer_path(corpus.PIECE_MODEL)
    )
    texts = tables.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
    ).fetchall()
    rows = records(queries.piece_ids(spark, data_dir))
    actual = sorted(
        (row["doc_id"], list(row["ids"]), row["round_trip"]) for row in rows
    )
    assert actual == [(doc_id, tokenizer.encode(text), True) for doc_id, text in texts]


def test_quality_verdicts_separate_high_and_low_quality_docs(spark, data_dir, tables):
    result = queries.quality_verdicts(spark, data_dir)
    expected = tables.sql(queries_sql.TEXT_STATISTICS)
    assert_same_result(result.select(*expected.columns), expected)

    quality_by_id = dict(tables.sql("SELECT doc_id, quality FROM labels").fetchall())
    passing_rows = collect_tuples(
        result.filter("NOT base_failed").select("doc_id", "kept")
    )
    low_quality_kept, high_quality_kept = (
        [is_kept for i, is_kept in passing_rows if quality_by_id.get(i) == label]
        for label in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.99 and np.mean(low_quality_kept) < 0.1


@pytest.mark.parametrize(
    "query, verdict, label",
    [
        (queries.site_aware_quality, "kept", "quality"),
        (queries.toxicity_scores, "predicted", "toxic"),
    ],
)
def test_classifier_accuracy_on_held_out_labels(
    spark, data_dir, tables, query, verdict, label
):
    rows = records(query(spark, data_dir))
    assert len(rows) == len(tables.sql("FROM documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    ground_truth = dict(tables.sql(f"SELECT doc_id, {label} FROM labels").fetchall())
    held_out = [
        (ground_truth.get(row["doc_id"]), row[verdict])
        for row in rows
        if row["held_out"]
    ]
    correct_by_class = [
        [y_pred == y_true for y_true, y_pred in held_out if y_true == n] for n in (0, 1)
    ]
    assert (
        min(map(np.mean, correct_by_class)) > 0.75
        and np.mean(correct_by_class[0] + correct_by_class[1]) > 0.93
    )


def test_token_file_index(spark, data_dir, tables):
    tokenizer = Tokenizer.from_file(
        corpus.resolve_tokenizer_path(corpus.WORD_TOKENIZER)
    )
    expected, offset = [], 0
    for doc_id, text in tables.sql(
        "SELECT doc_id, text FROM documents ORDER BY 1"
    ).fetchall():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(collect_tuples(queries.token_file_index(spark, data_dir))) == expected
