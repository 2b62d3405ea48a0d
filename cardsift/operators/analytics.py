"""Fraud rate breakdowns and single-row summaries of the data layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, when

from cardsift.functions import exact
from cardsift.functions.conversions import MERCHANT_PREFIX
from cardsift.functions.exact import percent
from cardsift.functions.features import feature, is_night
from cardsift.functions.scores import fraud_count

# Boundaries between transaction amount bands.
AMOUNT_EDGES = (50, 200, 500, 1000)


def _with_fraud_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "fraud_rate_pct", percent(col("frauds"), col("transactions"), 4)
    )


def night_vs_day(analytics: DataFrame) -> DataFrame:
    """Roll up the published aggregates by night and day, sorted by descending fraud rate."""
    period = when(is_night("hour"), "night").otherwise("day")
    counts = analytics.groupBy(period.alias("period")).agg(
        F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds")
    )
    return _with_fraud_rate(counts).orderBy(desc("fraud_rate_pct"))


def amount_bands(silver: DataFrame, edges: tuple[int, ...] = AMOUNT_EDGES) -> DataFrame:
    """Return the fraud rate per amount band, lowest band first. Lower bounds are inclusive."""
    amount = col("amount")
    band = when(amount < edges[0], f"under_{edges[0]}")
    for low, high in zip(edges, edges[1:]):
        band = band.when(amount < high, f"{low}_to_{high}")
    counts = silver.groupBy(band.otherwise(f"from_{edges[-1]}").alias("band")).agg(
        count("*").alias("transactions"),
        fraud_count().alias("frauds"),
        F.min(amount).alias("smallest"),
    )
    return _with_fraud_rate(counts).orderBy("smallest").drop("smallest")


def class_profile(silver: DataFrame) -> DataFrame:
    """Return mean amount, city population and hour for fraudulent and legitimate transactions."""
    amount = col("amount")
    row_count = F.sum("transactions")
    partial_sums = silver.groupBy(
        "is_fraud", exact.magnitude(amount).alias("magnitude")
    ).agg(
        count("*").alias("transactions"),
        exact.money_partial_sums(amount).alias("amounts"),
        count("city_pop").alias("cities"),
        exact.integer_sum(col("city_pop")).alias("people"),
        exact.integer_sum(feature("hour")).alias("hours"),
    )
    pop_sum, hour_sum = (
        F.sum(name).cast("decimal(32,0)") for name in ("people", "hours")
    )
    profile = partial_sums.groupBy("is_fraud").agg(
        row_count.alias("transactions"),
        exact.money_mean(col("amounts"), row_count).alias("avg_amount"),
        exact.rounded_quotient(pop_sum, F.sum("cities"), 0)
        .cast("double")
        .alias("avg_city_pop"),
        exact.rounded_quotient(hour_sum, row_count, 2).cast("double").alias("avg_hour"),
    )
    return profile.orderBy("is_fraud")


def _volume_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        fraud_count().alias("frauds"),
        percent(fraud_count(), count("*"), 3).alias("fraud_rate_pct"),
    ]


def time_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the earliest and latest transaction timestamps."""
    return [
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"),
    ]


def quality_aggregates() -> list[Column]:
    """Return the `duplicates` and `leftover_prefixes` aggregates. Both should be 0 after cleaning.

    A row with a null id counts as a duplicate because its uniqueness cannot be verified.
    """
    return [
        (count("*") - count_distinct("transaction_id")).alias("duplicates"),
        count_if(col("merchant_name").startswith(MERCHANT_PREFIX)).alias(
            "leftover_prefixes"
        ),
    ]


def silver_quality(silver: DataFrame) -> DataFrame:
    """Summarise row count, fraud rate, data quality issues and time range in one row."""
    return silver.agg(
        *_volume_aggregates(), *quality_aggregates(), *time_range_aggregates()
    )


def ml_input_summary(ml_input: DataFrame) -> DataFrame:
    """Summarise row count, fraud rate, time range and amounts <= 0 (log undefined) in one row."""
    non_positive_count = count_if(col("amount") <= 0).alias("non_positive_amounts")
    return ml_input.agg(
        *_volume_aggregates(), *time_range_aggregates(), non_positive_count
    )


def live_fraud_analytics(unified: DataFrame, labels: DataFrame) -> DataFrame:
    """Return fraud rates by origin, category and hour, using the current late-arriving labels.

    Rates cover labelled rows only. Batch rows already have labels, so only stream rows are joined.
    """
    df = unified.select(
        "transaction_id",
        "origin",
        "category",
        feature("hour").alias("hour"),
        "is_fraud",
    )
    live = df.filter("origin = 'stream'").drop("is_fraud")
    live = live.join(
        labels.select("transaction_id", "is_fraud"), "transaction_id", "left"
    )
    labelled = df.filter("origin = 'batch'").unionByName(live)
    return labelled.groupBy("origin", "category", "hour").agg(
        count("*").alias("transactions"),
        count("is_fraud").alias("labelled"),
        fraud_count().alias("frauds"),
        percent(fraud_count(), count("is_fraud"), 4).alias("fraud_rate_pct"),
    )
