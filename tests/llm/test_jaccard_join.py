"""Test the Jaccard join and connected components against a brute-force pairwise comparison."""

import itertools
import random

import pyarrow as pa
import pytest

from cardsift.llm import jaccard_join
from cardsift.llm.components import connected_components
from cardsift.llm.shingle_sets import Similarity
from cardsift.sources.scratch import temporary_folder
from tests.comparing import sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    lower,
    make_random_words,
    table,
    sliding_windows,
    split_words,
)


def make_near_duplicates() -> list[tuple]:
    """Build variants of one text, a chain of overlapping texts, boilerplate and short texts."""
    rng = random.Random(5)

    def mutate_words(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"{w}{rng.randrange(3)}" if i in positions else w
            for i, w in enumerate(words)
        ]

    original = make_random_words(rng, 120)
    boilerplate = make_random_words(rng, 60)
    long_passage = make_random_words(rng, 160)
    texts = [mutate_words(original, rng.randrange(5)) for _ in range(70)]
    texts += [long_passage[start : start + 100] for start in range(0, 60, 5)]
    texts += [
        boilerplate + make_random_words(rng, rng.randrange(1, 30)) for _ in range(30)
    ]
    texts += [make_random_words(rng, 40) for _ in range(20)]
    texts += [["Two", "words"], ["two\n", "WORDS"], ["two"]]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(lower(text))
    return frozenset(sliding_windows(words, min(width, len(words))) if words else ())


def all_links(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    shingle_sets = [
        (i, shingles(text, similarity.width)) for i, text in rows if i is not None
    ]
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def roots_of(edges: list[tuple]) -> dict[int, int]:
    components = {}
    for edge in edges:
        merged = set().union(
            *(components.get(endpoint, {endpoint}) for endpoint in edge)
        )
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_components_match_brute_force(spark, either_join):
    rows = make_near_duplicates() + EDGE_CASE_ROWS
    similarity = Similarity(width=4, percent=85)
    roots = roots_of(all_links(rows, similarity))
    actual = jaccard_join.components(table(spark, rows), similarity)
    assert sorted_rows(
        actual.select("doc_id", "n_shingles", "component_id")
    ) == sorted_rows(
        [
            (doc_id, len(shingles(text, 4)), roots.get(doc_id, doc_id))
            for doc_id, text in rows
        ]
    )


def test_finds_all_pairs_at_or_above_threshold(spark):
    boundary_words = [f"edge{n}" for n in range(14)]
    rows = make_near_duplicates() + [
        (500, " ".join(boundary_words)),
        (501, " ".join(boundary_words[:12])),
    ]
    edges, members = jaccard_join.find_similar_pairs(table(spark, rows))
    class_by_doc_id = dict(sorted_rows(members.select("doc_id", "class_id")))
    expected = {
        tuple(sorted(map(class_by_doc_id.get, edge)))
        for edge in all_links(rows, Similarity())
    }
    assert sorted_rows(edges) == sorted_rows(
        [(left, right) for left, right in expected if left != right]
    )
    assert (500, 501) in expected


def test_empty_input_returns_no_components(spark):
    assert jaccard_join.components(table(spark, [])).count() == 0


def test_randomly_ordered_chain_forms_one_component(spark):
    nodes = random.Random(1).sample(range(-5, 25), 30)
    edges = spark.createDataFrame(
        pa.table({"one": nodes[1:] + [77], "other": nodes[:-1] + [78]})
    )
    with temporary_folder(spark) as temp_dir:
        roots = dict(sorted_rows(connected_components(edges, temp_dir)))
    assert roots == dict.fromkeys(nodes, -5) | {77: 77, 78: 77}


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        Similarity(percent=0)
