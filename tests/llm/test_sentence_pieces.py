"""Test Viterbi encoding against the SentencePiece library, and decoding by round trip."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cardsift.llm import arrays, corpus, sentence_pieces
from cardsift.llm.word_cache import WordCache
from tests.comparing import collect_tuples
from tests.llm.texts import EDGE_CASE_ROWS, make_random_words, table

# Appending these bytes to a serialized model overrides its model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file():
    return corpus.resolve_tokenizer_path(corpus.PIECE_MODEL)


def encode_with_both_tokenizers(
    model_proto: bytes, texts: list[str]
) -> tuple[list, list]:
    model = sentence_pieces.PieceModel(model_proto)
    ids = WordCache(model.encode_words).ids(model.words(pa.array(texts)))
    assert model.decode(*ids).tolist() == texts
    tokenizer = SentencePieceProcessor(model_proto=model_proto)
    return arrays.as_lists(*ids).tolist(), tokenizer.encode(texts)


def test_bpe_ids_match_sentencepiece_on_concatenated_pieces(model_file):
    rng = random.Random(1)
    tokenizer = SentencePieceProcessor(model_file=model_file)
    pieces = [
        tokenizer.id_to_piece(n).replace("▁", " ") for n in range(259, len(tokenizer))
    ]
    edge_cases = [*"  \n\t\r=-as0\U0001f9ff\x00", "<s>", "<0x41>"]
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(3000)]
    for _ in range(300):
        texts.append(
            "".join(
                fragment * rng.randrange(40)
                for fragment in rng.choices(edge_cases, k=4)
            )
        )
    actual, expected = encode_with_both_tokenizers(
        Path(model_file).read_bytes(), texts + ["ab" * 500, " " * 700]
    )
    assert actual == expected


def test_unigram_ids_match_sentencepiece(model_file):
    rng = random.Random(2)
    bpe_tokenizer = SentencePieceProcessor(model_file=model_file)
    texts = [
        " ".join(make_random_words(rng, 8)).capitalize() + ", é \U0001f9ff."
        for _ in range(300)
    ]
    actual, expected = encode_with_both_tokenizers(
        Path(model_file).read_bytes() + UNIGRAM_TRAINER_SPEC, texts
    )
    assert actual == expected != bpe_tokenizer.encode(texts)


def test_dataframe_encode_decode_round_trip(spark, model_file):
    rows = [*EDGE_CASE_ROWS, (1, "a literal ▁ reads as a space")]
    encoded = sentence_pieces.encode(table(spark, rows), model_file)
    tokenizer = SentencePieceProcessor(model_file=model_file)
    expected = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    assert collect_tuples(encoded) == [
        (doc_id, len(ids), ids, doc_id != 1) for doc_id, ids in expected
    ]
    assert sentence_pieces.encode(table(spark, []), model_file).count() == 0

    lead_byte_id, word_id = tokenizer.piece_to_id(["<0xC3>", "▁word"])
    expected += [(2, None), (3, [1, word_id, None, 10**6, 2]), (4, [lead_byte_id])]
    ids_df = spark.createDataFrame(
        pa.table(dict(zip(["doc_id", "ids"], zip(*expected))))
    )
    assert collect_tuples(sentence_pieces.decode(ids_df, model_file)) == [
        *((doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows),
        (2, ""),
        (3, tokenizer.decode([word_id, 0, 0])),
        (4, "�"),
    ]
