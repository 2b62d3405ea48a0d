"""Small corpora for the tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Nulls in both columns, blank and very long texts, a duplicate row and an ID with two texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\x0b\x0c"),
    (None, "a text that has no id"),
    (None, None),
    (903, "the same row twice"),
    (903, "the same row twice"),
    (904, "one id"),
    (904, "with two texts"),
    (-905, "Ünïcode ΣΑΣ İ \U0001f600 nul\x00byte no\u00a0break"),
    (906, "x" * 30_000),
    (907, " ".join(f"w{n * n % 4001}" for n in range(6_000))),
]

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = "document row key score words digest salt count size block rank deleted listed".split()


def table(spark: SparkSession, rows: list[tuple], id_col: str = "doc_id") -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, with extra columns to catch name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    extra_columns = {name: lit("extra") for name in _CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(pa.table(columns)).coalesce(3).withColumns(extra_columns)
    )


def labels(
    spark: SparkSession, label_col: str, label_by_id: dict[int, int | None]
) -> DataFrame:
    ids = pa.array(list(label_by_id), pa.int64())
    values = pa.array(list(label_by_id.values()), pa.int32())
    return spark.createDataFrame(pa.table({"doc_id": ids, label_col: values})).coalesce(
        1
    )


def make_random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate synthetic words of one to three syllables."""
    syllables = "ba ko mi tu ren sa lo vi den qua pe zu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def is_jvm_only(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|InArrow", df._jdf.queryExecution().toString())
