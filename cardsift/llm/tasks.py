"""Helpers for applying vectorised functions to a DataFrame's text column in bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task's working memory is a small multiple of this, or of its longest text.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[np.ndarray | pa.Array]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Select the `carry` columns and `text`, replacing null text with an empty string."""
    return docs.select(*carry, text_or_empty().alias("text"))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` bytes of text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        target_size = 1 + sizes.sum() // max(round(sizes.sum() / chunk_bytes), 1)
        starts = np.unique(
            (np.cumsum(sizes) - sizes) // target_size, return_index=True
        )[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=schema.names).cast(schema)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def result_schema(df: DataFrame, carry: Sequence[str], added_schema: str) -> StructType:
    return StructType([*df.select(*carry).schema, *StructType.fromDDL(added_schema)])


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` with `mapInArrow` while keeping executor memory overhead low.

    Sets a small Arrow batch size unless the session already configures one, and releases unused
    Arrow memory after each partition so that idle workers do not retain it.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)

    def apply_and_release_memory(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release_memory, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_schema: str,
    carry: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to the text column and return the `carry` columns plus its output columns.

    `added_schema` is the DDL for the new columns. If `carry` is empty, `func` may return any number
    of rows.
    """
    schema = result_schema(docs, carry, added_schema)
    target_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield record_batch(
                [*chunk.columns[:-1], *func(chunk["text"])], target_schema
            )

    return map_batches(select_texts(docs, carry), process_batches, schema)


class WorkerSingleton:
    """An object that is lazily initialised once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], object]):
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]
