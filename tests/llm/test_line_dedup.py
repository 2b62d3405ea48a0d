"""Test winnowing-based line deduplication against a brute-force reference."""

import random

import pytest

from cardsift.llm.line_dedup import remove_repeated_runs
from tests.comparing import sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_random_words,
    is_jvm_only,
    table,
    split_words,
)


def reference_line_dedup(
    rows: list[tuple], min_lines: int, min_words: int
) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(
                    lines[i].strip(" \t\x0b\x0c\r") for i in nonblank_indices[start:end]
                )
                meets_threshold = (
                    len(run) >= min_lines
                    or len(split_words(" ".join(run))) >= min_words
                )
                if meets_threshold and run in seen:
                    removed_indices.update(nonblank_indices[start:end])
                seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = doc_id, text and deduped_text, len(removed_indices)
    return [results[row] for row in rows]


def make_overlapping_texts() -> list[tuple]:
    rng = random.Random(7)
    line_pool = [
        " ".join(make_random_words(rng, size))
        for size in (1, 2, 3, 4, 20, 30, 49, 50, 70)
    ]
    line_pool += ["", " ", f"  {line_pool[1]}\r"]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(12)))) for n in range(80)
    ]
    return [*rows, rows[5], (80, "again\n" * 30), (None, line_pool[8]), *EDGE_CASE_ROWS]


def assert_duplicate_lines_removed(spark, min_lines: int, min_words: int) -> None:
    rows = make_overlapping_texts()
    docs = table(spark, rows)
    actual = remove_repeated_runs(docs, min_lines, min_words)
    assert actual.columns == [*docs.columns, "n_lines_removed"] and is_jvm_only(actual)
    expected = reference_line_dedup(rows, min_lines, min_words)
    assert sorted_rows(
        actual.select("doc_id", "text", "n_lines_removed")
    ) == sorted_rows(expected)


def test_removes_duplicate_runs_and_keeps_first_occurrence(spark, either_join):
    assert_duplicate_lines_removed(spark, min_lines=3, min_words=50)


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (4, 10_000)])
def test_custom_run_length_thresholds(spark, min_lines, min_words):
    assert_duplicate_lines_removed(spark, min_lines, min_words)


def test_wrap_sentences_removes_duplicate_passage_within_line(spark):
    rng = random.Random(8)

    def make_sentences(count: int) -> str:
        endings = rng.choices([". ", "! ", "? "], k=count)
        return "".join(
            " ".join(make_random_words(rng, 12)) + ending for ending in endings
        )

    passage = make_sentences(5)
    prefix = make_sentences(1)
    suffix = make_sentences(1)
    short_passage = make_sentences(2)
    clean_rows = [
        (0, f"{make_sentences(2)}{passage}\n{short_passage}"),
        (1, f"{short_passage}\n\n{make_sentences(4)}"),
    ]
    clean_rows += EDGE_CASE_ROWS
    docs = table(spark, [*clean_rows, (2, f"title\n{prefix}{passage}{suffix}\n")])
    actual = remove_repeated_runs(docs, wrap_sentences=True)
    assert is_jvm_only(actual)
    assert sorted_rows(
        actual.select("doc_id", "text", "n_lines_removed")
    ) == sorted_rows(
        [*((*row, 0) for row in clean_rows), (2, f"title\n{prefix}{suffix}\n", 5)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(table(spark, [])).count() == 0
