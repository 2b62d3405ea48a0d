"""Test text statistics against pure Python, and the likelihood ratio on texts of known quality."""

import math
import random
from collections import Counter

import pytest

from cardsift.llm import quality_rules
from tests.comparing import sorted_rows, records
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_random_words,
    is_jvm_only,
    table,
    sliding_windows,
    split_words,
)


def statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(4)
    fragments = [
        "a ",
        "b ",
        "A ",
        "c\n",
        "\n",
        " \n",
        "\t",
        "#<",
        "é\U0001f600 ",
        "d\r\n",
        "e ",
        "f ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(150)))) for n in range(200)
    ]
    rows += EDGE_CASE_ROWS
    actual = quality_rules.text_statistics(table(spark, rows))
    assert sorted_rows(actual) == sorted_rows(
        [(doc_id, *statistics(text)) for doc_id, text in rows]
    )


def test_log_ratio_matches_exact_ngram_reference(spark):
    def extract_ngrams(text: str) -> list:
        return text.split() + sliding_windows([*text.split(), ""], 2)

    texts = ["a b a", "b c", "c c c d"]
    buckets = quality_rules.MAX_BUCKETS
    target_counts = Counter(extract_ngrams(texts[0]))
    raw_counts = Counter(sum(map(extract_ngrams, texts), []))

    def compute_log_ratio(ngram: object) -> float:
        p_raw = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return math.log(
            (target_counts[ngram] + buckets * p_raw)
            / (target_counts.total() + buckets)
            / p_raw
        )

    docs = table(spark, list(enumerate(texts)))
    scored_docs = quality_rules.evaluate_quality(
        docs, docs.filter("doc_id = 0"), buckets=buckets
    )
    expected = [
        sum(map(compute_log_ratio, extract_ngrams(text))) / len(extract_ngrams(text))
        for text in texts
    ]
    actual = [score for _, score in sorted_rows(scored_docs["doc_id", "log_ratio"])]
    assert actual == pytest.approx(expected, abs=1e-8)


def test_rejects_low_quality_docs_and_keeps_prose_outside_target_set(spark):
    rng = random.Random(6)
    rows = [(n, " ".join(make_random_words(rng, 400))) for n in range(300)]
    rows += [
        (n, "### ".join(make_random_words(rng, 400))) for n in range(300, 320)
    ] + EDGE_CASE_ROWS
    docs = table(spark, rows)
    scored_docs = quality_rules.evaluate_quality(
        docs, docs.filter("doc_id BETWEEN 0 AND 199")
    )
    scored_rows = records(scored_docs)
    assert len(scored_rows) == len(rows) and is_jvm_only(scored_docs)
    assert {row["doc_id"] for row in scored_rows if row["kept"]} == set(range(300))
    assert not any(
        row["base_failed"] for row in scored_rows if row["doc_id"] in range(300, 320)
    )


def test_empty_target_applies_only_base_rules(spark):
    empty_docs = table(spark, [])
    scored_rows = records(
        quality_rules.evaluate_quality(table(spark, EDGE_CASE_ROWS), empty_docs)
    )
    assert all(
        row["log_ratio"] == 0 and row["kept"] != row["base_failed"]
        for row in scored_rows
    )
    assert quality_rules.evaluate_quality(empty_docs, empty_docs).count() == 0
