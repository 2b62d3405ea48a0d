"""Feature table construction and index encoding of categorical features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from cardsift.functions.features import FEATURES, feature
from cardsift.operators.keys import salted_left_join
from cardsift.operators.ranking import with_row_index

# Vocabularies up to this size are broadcast; larger ones use a salted shuffle join.
MAX_BROADCAST_BYTES = 16 * 2**20
# A model stores its entire vocabulary, so vocabularies above this size are rejected.
MAX_MODEL_BYTES = 16 * 2**20
_BYTES_PER_ENTRY = 64


def feature_table(rows: DataFrame) -> DataFrame:
    """Return the ID and the nine features of each transaction."""
    return rows.select(
        "transaction_id", *(feature(name).alias(name) for name in FEATURES)
    )


def _distinct_categories(train: DataFrame) -> DataFrame:
    return train.select("category").filter("category IS NOT NULL").distinct()


def _estimate_vocabulary_bytes(vocabulary: DataFrame) -> int:
    return (
        vocabulary.agg(F.sum(octet_length("category") + _BYTES_PER_ENTRY)).first()[0]
        or 0
    )


def category_vocabulary(train: DataFrame) -> DataFrame:
    """Return the distinct training categories, indexed from 0 in code-point order."""
    return with_row_index(_distinct_categories(train), ["category"], "category_index")


def vocabulary_for_model(categories: DataFrame) -> list[str]:
    """Collect the vocabulary as a list, in the same order as `category_vocabulary`.

    Expects a materialized DataFrame with one row per category.
    """
    if (size_bytes := _estimate_vocabulary_bytes(categories)) > MAX_MODEL_BYTES:
        raise ValueError(f"a vocabulary of {size_bytes} bytes is too large for a model")
    return sorted(row.category for row in _distinct_categories(categories).collect())


def encode_categoricals(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Index-encode `category` and `is_night`. Out-of-vocabulary categories get a null index."""
    categoricals = rows.select(
        "transaction_id",
        "category",
        feature("is_night").cast("long").alias("is_night_index"),
    )
    if _estimate_vocabulary_bytes(vocabulary) <= MAX_BROADCAST_BYTES:
        encoded = categoricals.join(broadcast(vocabulary), "category", "left")
    else:
        encoded = salted_left_join(
            categoricals, vocabulary, "category", col("transaction_id")
        )
    return encoded.select(
        "transaction_id", "category", "category_index", "is_night_index"
    )
