"""Helpers for reading corpus tables and filtering documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from cardsift.llm.lookups import broadcast_if_small
from cardsift.session import prepare
from cardsift.sources.scratch import materialize

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: `documents` (doc_id, text, lang, source, n_chars), `labels` or `benchmark`."""
    return prepare(spark).read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def held_out(num_folds: int) -> Column:
    """Check whether `doc_id` hashes to the holdout fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        1
    )


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep rows whose id is in the single-column `ids_df`. Text is shuffled only if `ids_df` is large."""
    return _filter_join(docs_df, ids_df, col("doc_id"), "left_semi")


def exclude_by_key(
    docs_df: DataFrame, excluded_df: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Drop rows whose `join_key` (default `doc_id`) is in the single-column `excluded_df`."""
    return _filter_join(
        docs_df,
        excluded_df,
        col("doc_id") if join_key is None else join_key,
        "left_anti",
    )


def _filter_join(
    docs_df: DataFrame, keys_df: DataFrame, join_key: Column, how: str
) -> DataFrame:
    distinct_keys_df = broadcast_if_small(
        materialize(keys_df.toDF("listed").distinct())
    )
    keyed_df = docs_df.select(join_key.alias("key"), struct("*").alias("row"))
    return keyed_df.join(
        distinct_keys_df, col("key").eqNullSafe(col("listed")), how
    ).select("row.*")
