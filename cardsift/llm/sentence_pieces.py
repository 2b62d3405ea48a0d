"""SentencePiece encoding and decoding for unigram and BPE models.

Text is normalised with the model's rules, then split into words at boundaries that no piece can
span. Each distinct word is segmented once by `viterbi.Segmenter`. The resulting ids match the
`sentencepiece` library.
"""

from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from cardsift.llm import arrays, tasks
from cardsift.llm.viterbi import Segmenter
from cardsift.llm.word_cache import WordCache

_SPACE = "▁"
# Protobuf field numbers and enum values used in a SentencePiece model file.
_PIECE, _TRAINER, _TYPE = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
# Append to a serialised model to disable its normaliser: no character map, prefix or trimming.
_WITHOUT_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# Longer words outlast the rest of a batch and defeat vectorisation, so the library segments them.
_MAX_BATCHED_LENGTH = 256
_BATCH_CHARACTERS = 1 << 18


def encode(
    docs: DataFrame, model_file: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row of `docs` as SentencePiece ids, including rows with a duplicate or null id.

    Returns the `carry` columns plus `n_pieces`, `ids` and `round_trip`. `ids` excludes BOS and EOS
    tokens and is empty for null or empty text. `round_trip` is true if decoding reproduces the
    text. It is false only where the model itself is lossy, as it treats U+2581 as a space.
    """
    model = PieceModel(Path(model_file).read_bytes())
    cache = tasks.WorkerSingleton(
        docs.sparkSession, lambda: (model, WordCache(model.encode_words))
    )

    def encode_texts(texts: pa.Array) -> tasks.Columns:
        worker_model, word_cache = cache.get()
        ids, offsets = word_cache.ids(worker_model.words(texts))
        round_trip = pc.equal(worker_model.decode(ids, offsets), texts)
        return [np.diff(offsets), arrays.as_lists(ids, offsets), round_trip]

    added_schema = "n_pieces long, ids array<int>, round_trip boolean"
    return tasks.map_texts(docs, encode_texts, added_schema, carry)


def decode(
    df: DataFrame, model_file: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `ids` and return the `carry` columns plus `text`.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids decode as the
    unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = PieceModel(Path(model_file).read_bytes())
    shared_model = tasks.WorkerSingleton(df.sparkSession, lambda: model)
    schema = tasks.result_schema(df, carry, "text string")
    target_schema = tasks.arrow_schema(schema)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            offsets = arrays.sizes_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            texts = shared_model.get().decode(ids, offsets)
            yield tasks.record_batch([*batch.columns[:-1], texts], target_schema)

    return tasks.map_batches(
        df.select(*carry, col("ids").cast("array<int>")), decode_batches, schema
    )


class PieceModel:
    """A parsed SentencePiece model. Models with user-defined or unused pieces are rejected."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        self._verbatim = SentencePieceProcessor(
            model_proto=model_proto + _WITHOUT_NORMALISER
        )
        fields = list(_iter_protobuf_fields(model_proto))
        trainer_spec = dict(
            _iter_protobuf_fields(
                b"".join(value for field, value in fields if field == _TRAINER)
            )
        )
        piece_types = [
            dict(_iter_protobuf_fields(v)).get(_TYPE, _NORMAL)
            for field, v in fields
            if field == _PIECE
        ]
        algorithm = trainer_spec.get(_TYPE, _UNIGRAM)
        if algorithm not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models of ordinary pieces are supported"
            )

        pieces, surfaces, byte_ids = {}, [], {}
        for piece_id, piece_type in enumerate(piece_types):
            piece = processor.id_to_piece(piece_id).replace(_SPACE, " ")
            if piece_type == _NORMAL:
                pieces[piece] = piece_id, processor.get_score(piece_id)
                surfaces.append(piece.encode())
            elif piece_type == _BYTE:
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            else:
                surfaces.append(processor.decode([piece_id]).encode())
        self._unknown_id = processor.unk_id()
        self._segmenter = Segmenter(pieces, self._unknown_id, merges=algorithm == _BPE)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._byte_ids = np.array(
            [byte_ids[byte] for byte in sorted(byte_ids)], np.int32
        )
        self._prefix = processor.normalize("a").removesuffix("a").replace(_SPACE, " ")
        self._cuts = _cuts(pieces, keep_unknown_together=not byte_ids)

    def words(self, texts: pa.Array) -> arrays.Spans:
        """Normalise the texts and split them into spans that can be segmented independently."""
        normalised = [
            text.replace(_SPACE, " ")
            for text in self._library.normalize(texts.tolist())
        ]
        data, offsets = arrays.utf8_buffers(pa.array(normalised, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return arrays.Spans(
            data, bounds[:-1], np.diff(bounds), np.searchsorted(bounds, offsets)
        )

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode normalised words and return the flattened ids and the piece count per word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        short_idx, long_idx = (
            np.flatnonzero((lengths > _MAX_BATCHED_LENGTH) == flag) for flag in (0, 1)
        )
        batches = np.array_split(
            short_idx, 1 + lengths[short_idx].sum() // _BATCH_CHARACTERS
        )
        encoded = [
            self._segmented([words[i] for i in batch.tolist()]) for batch in batches
        ]
        encoded.append(
            pa.array(
                [self._verbatim.encode(words[i]) for i in long_idx], encoded[0].type
            )
        )
        ordered = pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([short_idx, long_idx]))
        )
        ids, offsets = arrays.from_lists(ordered)
        return ids, np.diff(offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, piece_offsets = arrays.utf8_buffers(self._surfaces.take(ids))
        raw_texts = arrays.as_binaries(data, piece_offsets[offsets]).tolist()
        texts = [
            text.decode(errors="replace").removeprefix(self._prefix)
            for text in raw_texts
        ]
        return pa.array(texts, pa.large_string())

    def _segmented(self, words: list[str]) -> pa.Array:
        """Segment words, using byte fallback if available or else merging consecutive unknowns."""
        ids, code_points, offsets = self._segmenter.segment(words)
        is_unknown = ids == self._unknown_id
        sizes = np.ones(len(ids), np.int64)
        if len(self._byte_ids):
            utf8_bytes = [
                chr(code_point).encode()
                for code_point in code_points[is_unknown].tolist()
            ]
            sizes[is_unknown] = list(map(len, utf8_bytes))
            ids = np.repeat(ids, sizes)
            ids[ids == self._unknown_id] = self._byte_ids[list(b"".join(utf8_bytes))]
        else:
            sizes[1:][is_unknown[1:] & is_unknown[:-1]] = 0
            sizes[offsets[:-1]] = 1
            ids = np.repeat(ids, sizes)
        return arrays.as_lists(ids, arrays.sizes_to_offsets(sizes)[offsets])


def _cuts(pieces: Iterable[str], keep_unknown_together: bool) -> np.ndarray:
    """Build a lookup table, keyed by byte pair, of character boundaries that no piece spans."""
    can_split = np.ones((256, 256), bool)
    is_known = np.zeros(256, bool)
    can_split[:, 0x80:0xC0] = False
    for piece in map(str.encode, pieces):
        is_known[piece[0]] |= len(piece) == 1
        for pair in zip(piece, piece[1:]):
            can_split[pair] = False
    if keep_unknown_together:
        can_split[np.ix_(~is_known, ~is_known)] = False
    return can_split.ravel()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field, message[pos - size : pos]
