"""Join helpers for lookup tables of any size.

The join strategy depends on the table's estimated size. Small tables are broadcast, and large ones
use a skew-resistant shuffle join. Both strategies produce the same results.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, struct, xxhash64

from cardsift.llm import arrays, tasks

# Session config key and default for the maximum size of a broadcast table.
BROADCAST_SETTING = "spark.cardsift.llm.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 64 << 20
BLOCK_BYTES = 16 << 20
SALT_BUCKETS = 1024


def document_key() -> Column:
    """Build a join key from the document id and text hash. Duplicate rows share a key."""
    return struct("doc_id", xxhash64(tasks.text_or_empty()).alias("digest"))


def _is_small(table: DataFrame, row_bytes: Column | int) -> bool:
    limit = int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )
    return (table.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= limit


def broadcast_if_small(table: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small. For joins without hot keys."""
    return F.broadcast(table) if _is_small(table, row_bytes) else table


def skew_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: Column,
    row_bytes: Column | int = 64,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df`, whose keys may be skewed, to a materialized table.

    If the table exceeds the broadcast limit, the join key is salted with a hash of `salt_by`. Each
    table row is replicated only for the salts that occur with its key.
    """
    if _is_small(table, row_bytes):
        return df.join(F.broadcast(table), key, how)
    salted = df.withColumn("salt", pmod(xxhash64(salt_by), lit(SALT_BUCKETS)))
    replicated = salted.select(key, "salt").distinct().join(table, key)
    return salted.join(replicated, [key, "salt"], how).drop("salt")


class Lookup:
    """Task-local lookup of integer columns by `key`. Missing keys return zeros."""

    def __init__(self, columns: dict[str, np.ndarray]):
        self._columns = columns

    def get(self, keys: np.ndarray, *names: str) -> list[np.ndarray]:
        positions = arrays.find_sorted(self._columns["key"][:-1], keys)
        return [self._columns[name][positions] for name in names]


def _sorted_columns(table: pa.Table) -> dict[str, np.ndarray]:
    """Return the columns sorted by key, each with a trailing zero sentinel for missing keys."""
    order = np.argsort(table["key"].to_numpy())
    return {
        name: np.append(table[name].to_numpy()[order], 0) for name in table.column_names
    }


def map_with_lookup(
    docs: DataFrame,
    table: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    compute: Callable[[pa.Array, Lookup], tasks.Columns],
    added_schema: str,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Like `tasks.map_texts`, with lookups in a materialized table of longs with a unique `key`.

    If the table exceeds the broadcast limit, documents are hash-partitioned into blocks. Each block
    requests the distinct keys that `extract_keys` returns for its texts and gets only those rows.
    """
    if _is_small(table, 8 * len(table.columns)):
        broadcast = docs.sparkSession.sparkContext.broadcast(
            _sorted_columns(table.toArrow())
        )
        return tasks.map_texts(
            docs,
            lambda text: compute(text, Lookup(broadcast.value)),
            added_schema,
            carry,
        )

    schema = tasks.result_schema(docs, carry, added_schema)
    arrow_schema = tasks.arrow_schema(schema)

    def get_block_keys(block: pa.Table) -> pa.Table:
        chunk_keys = [
            np.unique(extract_keys(chunk["text"]))
            for chunk in tasks.iter_chunks(block.to_batches())
        ]
        keys = np.unique(np.concatenate(chunk_keys))
        return pa.table(
            {"asker": np.full(len(keys), block["_block"][0].as_py()), "key": keys}
        )

    def process_block(block: pa.Table, matches: pa.Table) -> pa.Table:
        lookup = Lookup(_sorted_columns(matches))
        results = [
            tasks.record_batch(
                [*chunk.columns[:-2], *compute(chunk["text"], lookup)], arrow_schema
            )
            for chunk in tasks.iter_chunks(block.to_batches())
        ]
        return pa.Table.from_batches(results, arrow_schema)

    texts = tasks.select_texts(docs, carry)
    n_blocks = (
        1 + (texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0) // BLOCK_BYTES
    )
    bucketed = texts.withColumn("_block", pmod(xxhash64(*texts.columns), lit(n_blocks)))
    matches = (
        bucketed.groupBy("_block")
        .applyInArrow(get_block_keys, "asker long, key long")
        .join(table, "key")
    )
    return (
        bucketed.groupBy("_block")
        .cogroup(matches.groupBy("asker"))
        .applyInArrow(process_block, schema)
    )
