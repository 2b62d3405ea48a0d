"""Test winnowing-based decontamination against a brute-force n-gram lookup."""

import random
import re

from cardsift.llm.decontamination import find_contamination
from tests.comparing import sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    lower,
    make_random_words,
    table,
    sliding_windows,
)

COLUMNS = ["doc_id", "n_words", "hit_words", "item_ids", "n_hit", "contaminated"]


def reference_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    results = []
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item in items:
            ngram_size = min(13, len(tokenize(item)))
            item_ngrams = (
                set(sliding_windows(tokenize(item), ngram_size))
                if ngram_size
                else set()
            )
            for start, ngram in enumerate(sliding_windows(words, ngram_size)):
                if ngram in item_ngrams:
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids.add(item_id)
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                item_ids,
                len(hit_positions),
                is_contaminated,
            )
        )
    return results


def test_finds_all_shared_ngrams_across_item_lengths(spark, either_join):
    rng = random.Random(2)
    passages = [make_random_words(rng, size) for size in [*range(1, 16), 30, 60]]
    passages += [["la", "di"] * 9, ["na"] * 14, rng.choices(["a", "b"], k=40)]
    items = [(n, " ".join(words)) for n, words in enumerate(passages)]
    items += [
        items[16],
        (None, "A text, that has"),
        (50, None),
        (51, "?!"),
        (52, "ünïcode ΣΑΣ"),
    ]
    rows = [(800, " ".join(rng.choices(["a", "b"], k=3000))), *EDGE_CASE_ROWS]
    for doc_id in range(120):
        passage = passages[doc_id % len(passages)]
        start = rng.choice([0, 0, rng.randrange(len(passage))])
        excerpt = passage[start : start + rng.choice([12, 13, 14, 99])] * rng.choice(
            [1, 2]
        )
        words = (
            make_random_words(rng, rng.choice([0, 3, 150]))
            + excerpt
            + make_random_words(rng, doc_id % 3)
        )
        rows.append((doc_id, rng.choice([" ", ", ", "\n", "_"]).join(words).title()))
    actual = find_contamination(table(spark, rows), table(spark, items, "item_id"))
    assert sorted_rows(actual.select(*COLUMNS)) == sorted_rows(
        reference_contamination(rows, items)
    )


def test_empty_inputs_return_no_matches(spark):
    empty_benchmark = table(spark, [], "item_id")
    empty_docs = table(spark, [])
    actual = find_contamination(table(spark, EDGE_CASE_ROWS), empty_benchmark)
    assert sorted_rows(actual.select(*COLUMNS)) == sorted_rows(
        reference_contamination(EDGE_CASE_ROWS, [])
    )
    assert (
        find_contamination(
            empty_docs, table(spark, [(1, "an item")], "item_id")
        ).count()
        == 0
    )
