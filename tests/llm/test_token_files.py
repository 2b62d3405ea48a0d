"""Round-trip tests for the range coder and token files."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsift.llm import arrays, corpus, range_coder, token_files
from cardsift.llm.tokenizing import Encoder
from cardsift.llm.word_cache import WordCache
from tests.comparing import sorted_rows, records
from tests.llm.texts import EDGE_CASE_ROWS, table


def encoded_size(ids: np.ndarray, alphabet_size: int) -> int:
    encoded = range_coder.encode(ids, alphabet_size)
    assert np.array_equal(range_coder.decode(encoded, len(ids), alphabet_size), ids)
    return len(encoded)


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 2, 998, 999]), max_size=120))
def test_short_blocks_round_trip(ids):
    encoded_size(np.array(ids, np.int32), 1000)


@pytest.mark.parametrize("alphabet", [1, 2, range_coder.MAX_ALPHABET])
def test_random_ids_round_trip_across_multiple_lanes(alphabet):
    encoded_size(np.random.default_rng(1).integers(0, alphabet, 100_003), alphabet)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(2)
    skewed_ids = rng.integers(0, 16, 200_000)
    assert encoded_size(skewed_ids, 50_000) < 200_000 * 4.8 / 8
    # An order-0 model would need 10 bits per ID for order1_ids and 8 for order2_ids.
    order1_ids = np.tile(rng.permutation(1000), 200)
    assert encoded_size(order1_ids, 50_000) < 200_000 * 1.0 / 8
    order2_ids = np.tile(rng.integers(0, 300, 2000), 100)
    assert encoded_size(order2_ids, 50_000) < 200_000 * 1.2 / 8


def test_rejects_ids_outside_alphabet():
    with pytest.raises(ValueError):
        range_coder.encode(np.array([5]), 5)


def test_detects_corrupt_blocks():
    block = token_files.pack_block(
        pa.array([7, None]), np.arange(9), np.array([0, 4, 9]), 10
    )
    doc_ids, ids, offsets = token_files.unpack_block(block)
    assert (doc_ids.tolist(), ids.tolist(), offsets.tolist()) == (
        [7, None],
        [*range(9)],
        [0, 4, 9],
    )
    for pos in range(len(block)):
        # Simulate corruption by flipping one bit or truncating the block.
        for corrupted in (
            block[:pos] + bytes([block[pos] ^ 1]) + block[pos + 1 :],
            block[:pos],
        ):
            with pytest.raises(token_files.CorruptBlockError):
                token_files.unpack_block(corrupted)


def test_word_cache_returns_correct_ids_after_eviction():
    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.array([ord(c) for c in "".join(words)]), np.array(
            [len(w) for w in words]
        )

    cache = WordCache(encode_words, slot_bits=2, pool_ids=20)
    for n in range(30):
        texts = [f"the {n} {'long' * n}word the", "", "é the"]
        ids = arrays.as_lists(*cache.ids(arrays.split_words(pa.array(texts)))).tolist()
        assert ids == [[ord(c) for c in text if c != " "] for text in texts]


def test_word_fast_paths_match_reference_tokenizer():
    tokenizer_path = corpus.resolve_tokenizer_path(corpus.WORD_TOKENIZER)
    rng = random.Random(1)
    words = [
        "".join(rng.choices("stheSLI.,'é7", k=rng.randint(1, 6))) for _ in range(3000)
    ]
    words += ["a~", "<|endoftext|>", "<|ENDOFTEXT|>", "\u00a0"]
    ids, sizes = Encoder(Path(tokenizer_path).read_text(encoding="utf-8")).words(words)
    expected = Tokenizer.from_file(tokenizer_path).encode_batch(
        words, add_special_tokens=False
    )
    assert arrays.as_lists(ids, arrays.sizes_to_offsets(sizes)).tolist() == [
        enc.ids for enc in expected
    ]


@pytest.mark.parametrize(
    "name, by_word", [(corpus.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_files_store_reference_ids_in_order(
    spark, tmp_path, many_partitions, name, by_word
):
    rows = [
        (n * 37 % 101, f"It's text {n}, ~ é ́a~ <|endoftext|>x\x1cy")
        for n in range(60)
    ]
    rows += EDGE_CASE_ROWS
    tokenizer_path = corpus.resolve_tokenizer_path(name)
    token_files.write_tokens(
        table(spark, rows), tmp_path, tokenizer_path, 1, by_word, block_tokens=100
    )
    stored = records(token_files.read_tokens(spark, tmp_path).orderBy("start"))

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
        for i, t in rows
    ]
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in stored
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert [i for i, _ in actual] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row["n_tokens"] for row in stored] == [len(ids) for _, ids in actual]
    assert [row["start"] for row in stored] == [
        *arrays.sizes_to_offsets([len(i) for _, i in actual])[:-1]
    ]
    assert token_files.read_tokens(spark, tmp_path, between=(903, 904)).count() == 4


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    tokenizer_path = corpus.resolve_tokenizer_path(corpus.WORD_TOKENIZER)
    token_files.write_tokens(table(spark, []), tmp_path, tokenizer_path, 1)
    assert token_files.read_tokens(spark, tmp_path).count() == 0
