"""Batch medallion layers: raw bronze records to silver transactions to the two gold tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_format, lit, to_date, when

from cardsift import schemas
from cardsift.functions import exact
from cardsift.functions.clock import SECONDS_FORMAT, timestamp_literal
from cardsift.functions.conversions import canonical_columns, to_integer
from cardsift.functions.features import feature
from cardsift.functions.rules import valid_for_batch
from cardsift.functions.scores import fraud_count
from cardsift.operators.keys import min_row_per_key
from cardsift.operators.shaping import select_without_inlining

# Deduplication keeps the first-loaded record of each transaction. Column values break remaining
# ties, so the result is deterministic regardless of storage order.
LOAD_ORDER = (
    *schemas.LINEAGE.names,
    "row_no",
    *schemas.CANONICAL.names[1:],
    "is_fraud",
)
_GROUP_COLUMNS = ("category", "hour", "customer_state")


def with_ingestion_timestamp(records: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the `ingestion_timestamp` lineage column to records that already have `source_file`."""
    return records.withColumn("ingestion_timestamp", timestamp_literal(loaded_at))


def cast_records(records: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Return `passthrough_cols`, then the typed canonical columns and label, null if unparseable.

    Drops the PII fields and the unreliable `unix_time`.
    """
    return select_without_inlining(
        records,
        passthrough_cols,
        {**canonical_columns(), "is_fraud": to_integer("is_fraud")},
    )


def cast_bronze(bronze: DataFrame) -> DataFrame:
    """Cast all bronze rows to canonical types, including the columns required by `LOAD_ORDER`."""
    numbered = bronze.withColumn("row_no", to_integer("row_id"))
    return cast_records(numbered, [*schemas.LINEAGE.names, "row_no"])


def build_silver(
    bronze: DataFrame, columns: Sequence[str] = schemas.SILVER.names
) -> DataFrame:
    """Return the valid bronze rows, deduplicated by transaction ID.

    Invalid rows are filtered out first, so an invalid duplicate never displaces a valid record.
    Selecting fewer `columns` can reduce the shuffle size.
    """
    valid_rows = cast_bronze(bronze).filter(valid_for_batch())
    return min_row_per_key(valid_rows, ["transaction_id"], LOAD_ORDER, columns)


def select_scoring_input(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select only the ID, the nine model inputs and `extra_cols`, to prevent label leakage."""
    return df.select(*schemas.SCORING_INPUT.names, *extra_cols)


def ml_input(silver: DataFrame) -> DataFrame:
    """Return the ID, model inputs, label and a sortable time key. Models derive their own features."""
    split_key = date_format("transaction_ts", SECONDS_FORMAT)
    return select_scoring_input(silver, "is_fraud").withColumn("split_key", split_key)


def fraud_analytics(silver: DataFrame) -> DataFrame:
    """Aggregate counts, fraud rate and amounts by category, hour of day and state."""
    return _finalize_analytics(_aggregate_fraud_totals(silver))


def daily_fraud_totals(silver: DataFrame) -> DataFrame:
    """Compute unrounded daily partial sums for `fraud_analytics`, so single dates can be replaced."""
    return _aggregate_fraud_totals(
        silver, to_date("transaction_ts").alias("transaction_date")
    )


def analytics_from_daily(daily_totals: DataFrame) -> DataFrame:
    """Roll up `daily_fraud_totals` output into the equivalent `fraud_analytics` result."""
    count_aggs = (F.sum(name).alias(name) for name in ("transactions", "frauds"))
    amount_aggs = (
        exact.merge_partial_sums(col(name)).alias(name)
        for name in ("amounts", "fraud_amounts")
    )
    return _finalize_analytics(
        daily_totals.groupBy(*_GROUP_COLUMNS, "magnitude").agg(
            *count_aggs, *amount_aggs
        )
    )


def _aggregate_fraud_totals(silver: DataFrame, *extra_group_cols: Column) -> DataFrame:
    amount = col("amount")
    with_group_cols = silver.withColumns(
        {"hour": feature("hour"), "magnitude": exact.magnitude(amount)}
    )
    return with_group_cols.groupBy(*extra_group_cols, *_GROUP_COLUMNS, "magnitude").agg(
        count("*").alias("transactions"),
        fraud_count().alias("frauds"),
        exact.money_partial_sums(amount).alias("amounts"),
        exact.money_partial_sums(when(col("is_fraud") == 1, amount)).alias(
            "fraud_amounts"
        ),
    )


def _finalize_analytics(totals: DataFrame) -> DataFrame:
    transactions = F.sum("transactions")
    frauds = F.sum("frauds")
    amounts = col("amounts")
    fraud_amounts = col("fraud_amounts")
    return totals.groupBy(*_GROUP_COLUMNS).agg(
        transactions.alias("transactions"),
        frauds.alias("frauds"),
        exact.percent(frauds, transactions, 4).alias("fraud_rate_pct"),
        exact.money_sum(amounts).alias("total_amount"),
        coalesce(exact.money_sum(fraud_amounts), lit(0.0)).alias("fraud_amount"),
        exact.money_mean(amounts, transactions).alias("avg_ticket"),
        exact.money_mean(fraud_amounts, frauds).alias("avg_ticket_fraud"),
    )


def select_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the model inputs for the transactions in `ids`, which may be of any size."""
    distinct_ids = ids.select("transaction_id").distinct()
    return select_scoring_input(df).join(distinct_ids, "transaction_id", "left_semi")
