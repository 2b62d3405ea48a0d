"""Read and write token ids as compressed, checksummed blocks sorted by ascending `doc_id`.

A token folder contains two Parquet tables. `blocks` has one row per block of whole documents, with
`part` (its range partition), `offset` (of its first token within the partition), `n_tokens`,
`first_doc_id`, `last_doc_id` and the binary `block`. `parts` stores each partition's global offset
as `first_token`. It is written last, so a folder without it is incomplete.

Each block can be decoded independently. The layout is little-endian:

    "TOK1", alphabet size (u32), document count (u32), CRC-32 of the token ids as u32 (u32)
    document ids (i64 each); token counts (u32 each); document id validity flags (u8 each)
    range-coded token ids
    CRC-32 of all preceding bytes (u32)
"""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from cardsift.llm import arrays, range_coder, tasks
from cardsift.llm.tokenizing import Encoder
from cardsift.llm.word_cache import WordCache

BLOCK_TOKENS = 1 << 21
_MAGIC = b"TOK1"
_HEADER_FORMAT = "<4sIII"
_BLOCKS_SCHEMA = "part int, offset long, n_tokens long, first_doc_id long, last_doc_id long, block binary"
_PARTS_SCHEMA = "part int, first_token long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Blocks are large and already compressed. Small row groups limit how many a reader loads at once.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class CorruptBlockError(ValueError):
    """Raised when a block fails its integrity checks."""


def write_tokens(
    docs: DataFrame,
    folder: object,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode every text without special tokens, append `end_id`, and write a new token folder.

    Set `by_word` to encode each distinct word once; this needs a tokenizer that drops whitespace.
    A block is flushed once it reaches `block_tokens`. Documents are never split across blocks.

    Null or empty text produces only `end_id`. Duplicate rows are preserved. Rows with the same
    `doc_id` are ordered by text hash, and null ids sort first. Empty input is allowed.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    alphabet_size = 1 + max(
        end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    tokenizer = tasks.WorkerSingleton(
        spark, lambda: _tokenizer(tokenizer_json, by_word)
    )
    schema = tasks.arrow_schema(_BLOCKS_SCHEMA)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in tasks.iter_chunks(batches):
            ids, offsets = tokenizer.get()(chunk["text"])
            with_eos = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            yield chunk.select(["part", "doc_id"]).append_column(
                "ids", arrays.as_lists(*with_eos)
            )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in _rebatch_by_tokens(tokenize_batches(batches), block_tokens):
            ids, offsets = arrays.from_lists(batch["ids"])
            first_doc_id, last_doc_id = pc.min_max(batch["doc_id"]).as_py().values()
            block = pack_block(batch["doc_id"], ids, offsets, alphabet_size)
            row = (
                batch["part"][0].as_py(),
                offset,
                len(ids),
                first_doc_id,
                last_doc_id,
                block,
            )
            yield tasks.record_batch([[value] for value in row], schema)
            offset += len(ids)

    texts_df = tasks.select_texts(docs).withColumn("doc_id", col("doc_id").cast("long"))
    # Duplicates are interchangeable, so salting by source partition can safely spread them out.
    texts_df = texts_df.withColumns(
        {"digest": xxhash64("text"), "origin": spark_partition_id()}
    )
    partitioned_df = texts_df.repartitionByRange("doc_id", "digest", "origin")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "digest")
    with_part_df = sorted_df.select(
        spark_partition_id().alias("part"), "doc_id", "text"
    )
    blocks_df = tasks.map_batches(with_part_df, pack_partition, _BLOCKS_SCHEMA)
    blocks_df.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/blocks")

    # Safe to collect: one row per shuffle partition, regardless of the number of documents.
    sizes = (
        _blocks(spark, folder).groupBy("part").sum("n_tokens").toArrow().sort_by("part")
    )
    part_offsets = {
        "part": sizes["part"],
        "first_token": arrays.sizes_to_offsets(sizes[1].to_numpy())[:-1],
    }
    spark.createDataFrame(pa.table(part_offsets)).coalesce(1).write.parquet(
        f"{folder}/parts"
    )


def read_tokens(
    spark: SparkSession, folder: object, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read a token folder, optionally filtering to the inclusive `doc_id` range `between`.

    Returns one row per document with `doc_id`, `start` (global token offset), `n_tokens` and `ids`
    (packed as little-endian uint32). A corrupt block fails the read.
    """
    part_offsets = dict(
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts").collect()
    )
    schema = tasks.arrow_schema(_DOCUMENTS_SCHEMA)

    def decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, offset, block in zip(*batch.columns):
                doc_ids, ids, offsets = unpack_block(block.as_py())
                starts = part_offsets[part.as_py()] + offset.as_py() + offsets[:-1]
                columns = (
                    doc_ids,
                    starts,
                    np.diff(offsets),
                    arrays.as_binaries(ids, offsets),
                )
                yield tasks.record_batch(columns, schema)

    blocks_df = _blocks(spark, folder)
    doc_filter = lit(True)
    if between:
        low, high = between
        blocks_df = blocks_df.filter(
            (col("first_doc_id") <= high) & (col("last_doc_id") >= low)
        )
        doc_filter = col("doc_id").between(low, high)
    docs = tasks.map_batches(
        blocks_df.select("part", "offset", "block"), decode_blocks, _DOCUMENTS_SCHEMA
    )
    return docs.filter(doc_filter)


def pack_block(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, alphabet_size: int
) -> bytes:
    body = b"".join(
        [
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                alphabet_size,
                len(doc_ids),
                zlib.crc32(ids.astype("<u4")),
            ),
            doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            np.diff(offsets).astype("<u4").tobytes(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False).tobytes(),
            range_coder.encode(ids, alphabet_size),
        ]
    )
    return body + _checksum(body)


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a block into document ids, token ids and offsets, verifying both checksums."""
    body = memoryview(block)[:-4]
    if not block.startswith(_MAGIC) or not block.endswith(_checksum(body)):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, alphabet_size, n_docs, checksum = struct.unpack_from(_HEADER_FORMAT, body)
    columns, pos = [], struct.calcsize(_HEADER_FORMAT)
    for dtype in ("<i8", "<u4", bool):
        columns.append(np.frombuffer(body, dtype, n_docs, pos))
        pos += columns[-1].nbytes
    doc_ids, sizes, has_id = columns
    offsets = arrays.sizes_to_offsets(sizes.astype(np.int64))
    ids = range_coder.decode(body[pos:], int(offsets[-1]), alphabet_size).astype("<u4")
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return pa.array(doc_ids, mask=~has_id), ids, offsets


def _checksum(body: bytes | memoryview) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")


def _blocks(spark: SparkSession, folder: object) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")


def _tokenizer(tokenizer_json: str, by_word: bool) -> _Tokenize:
    encoder = Encoder(tokenizer_json)
    if not by_word:
        return lambda texts: encoder.texts(texts.tolist())
    cache = WordCache(encoder.words, slot_bits=23)
    return lambda texts: cache.ids(arrays.split_words(texts))


def _rebatch_by_tokens(
    batches: Iterable[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining = [], target_tokens
    for batch in batches:
        while len(batch):
            running_totals = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(
                int(np.searchsorted(running_totals, remaining)) + 1, len(batch)
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - running_totals[n_rows - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], target_tokens
    if buffer:
        yield pa.concat_batches(buffer)
