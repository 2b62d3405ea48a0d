"""Test PPM and the word baseline against dict-based reference models."""

import math
import random
from collections import Counter, defaultdict

import pytest

from cardsift.llm import language_model
from tests.comparing import sorted_rows, records
from tests.llm.texts import EDGE_CASE_ROWS, lower, make_random_words, table, split_words

COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


def steps(text: str | None, order: int) -> list[tuple[list[tuple], object]]:
    """Return a `(contexts, symbol)` pair for each symbol, with the longest context first."""
    symbols = ["start"] * order + [*(text or "").encode(), "end"]
    return [
        ([tuple(symbols[i - size : i]) for size in range(order, -1, -1)], symbols[i])
        for i in range(order, len(symbols))
    ]


def reference_scores(
    train_rows: list[tuple], rows: list[tuple], order: int
) -> list[tuple]:
    counts_by_context = defaultdict(Counter)
    token_counts = Counter()
    for _, text in train_rows:
        token_counts.update([*split_words(lower(text)), None])
        for contexts, symbol in steps(text, order):
            for context in contexts:
                counts_by_context[context][symbol] += 1

    def compute_probability(contexts: list[tuple], symbol: object) -> float:
        escape_prob, excluded = 1.0, set()
        for context in contexts:
            candidates = Counter(
                {
                    s: n
                    for s, n in counts_by_context[context].items()
                    if s not in excluded
                }
            )
            if symbol in candidates:
                return (
                    escape_prob
                    * candidates[symbol]
                    / (candidates.total() + len(candidates))
                )
            if candidates:
                escape_prob *= len(candidates) / (candidates.total() + len(candidates))
            excluded |= candidates.keys()
        return escape_prob / (257 - len(excluded))

    results = []
    smoothed_total = token_counts.total() + 0.5 * (len(token_counts) + 1)
    for doc_id, text in rows:
        counts = [token_counts[token] for token in [*split_words(lower(text)), None]]
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        score = sum(
            math.log10(compute_probability(*step)) for step in steps(text, order)
        )
        results.append((doc_id, len(counts), sum(map(bool, counts)), base_score, score))
    return results


def assert_scores_match(
    spark, train_rows: list[tuple], rows: list[tuple], order: int
) -> None:
    model = language_model.train(table(spark, train_rows), order)
    actual = sorted_rows(
        language_model.score(table(spark, rows), model).select(*COLUMNS)
    )
    for row, expected in zip(
        actual, sorted_rows(reference_scores(train_rows, rows, order)), strict=True
    ):
        assert row[:3] == expected[:3] and row[3:] == pytest.approx(
            expected[3:], rel=1e-9
        )


def test_scores_match_reference_model(spark, either_join):
    rng = random.Random(1)
    rows = [
        (n, " ".join(make_random_words(rng, n)).title()) for n in range(40)
    ] + EDGE_CASE_ROWS
    assert_scores_match(spark, rows[::2], rows, order=4)


def test_handles_max_order_and_empty_training_set(spark):
    assert_scores_match(
        spark, EDGE_CASE_ROWS[:6], EDGE_CASE_ROWS[:10], language_model.MAX_ORDER
    )
    assert_scores_match(spark, [], EDGE_CASE_ROWS[:10], order=0)


def test_unseen_text_has_fewer_bits_per_byte_than_shuffled_text(spark):
    rng = random.Random(2)
    model = language_model.train(
        table(spark, [(1, " ".join(make_random_words(rng, 5000)))])
    )
    unseen_text = " ".join(make_random_words(rng, 200))
    rows = [(1, unseen_text), (2, "".join(rng.sample(unseen_text, len(unseen_text))))]
    original, shuffled = records(
        language_model.score(table(spark, rows), model).orderBy("doc_id")
    )
    assert 2 * original["bits_per_byte"] < shuffled["bits_per_byte"]
    assert language_model.score(table(spark, []), model).count() == 0
