"""Queries that build and maintain bronze, silver and gold tables and report on historical data."""

from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct

from cardsift import schemas
from cardsift.functions.features import feature
from cardsift.operators import analytics, layers
from cardsift.operators.keys import prefilter_by_keys
from cardsift.plans import batch, incremental, upkeep
from cardsift.queries import inputs
from cardsift.sources import tables
from cardsift.sources.datasets import read_table
from cardsift.sources.json_files import read_scoring_json, write_scoring_json
from cardsift.sources.lake import Lake
from cardsift.sources.scratch import create_scratch_folder
from cardsift.streaming import drills


def provision_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision a lake, load data, provision it again, and count the rows in each table and view.

    Provisioning runs on every deployment, so it must preserve existing data. The view must also
    include rows appended after it was created.
    """
    lake = Lake.scratch(spark)
    upkeep.provision(lake)
    batch.write_silver(lake, inputs.bronze(spark, data_dir))
    lake.table(tables.LIVE).append(
        read_table(spark, data_dir, "stream_transactions"), "initial"
    )
    lake.table(tables.ERRORS).append(
        read_table(spark, data_dir, "stream_errors"), "initial"
    )
    upkeep.provision(lake)

    def describe_object(name: str) -> DataFrame:
        catalog_name = lake.catalog_name(name)
        kind = (
            "view"
            if spark.catalog.getTable(catalog_name).tableType == "VIEW"
            else "table"
        )
        return spark.table(catalog_name).selectExpr(
            f"'{name}' AS object_name",
            f"'{kind}' AS object_kind",
            "count(*) AS row_count",
        )

    names = [
        tables.SILVER.name,
        tables.LIVE.name,
        tables.ERRORS.name,
        tables.UNIFIED_VIEW,
    ]
    return reduce(DataFrame.unionByName, map(describe_object, names))


def csv_to_bronze(
    spark: SparkSession, data_dir: str, loaded_at: datetime = inputs.LOADED_AT
) -> DataFrame:
    """Ingest historical CSV files into bronze as strings with lineage, excluding the holdout set.

    Values are not trimmed or cast, so downstream layers can be rebuilt under new rules without the
    source files.
    """
    records = inputs.create_landing(spark, data_dir).records()
    return batch.write_bronze(Lake.scratch(spark), records, loaded_at).read()


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical records rejected during bronze ingestion, by file and reason."""
    rejected_df = (
        inputs.create_landing(spark, data_dir).records().filter("reason IS NOT NULL")
    )
    return (
        rejected_df.groupBy("source_file", "reason")
        .count()
        .withColumnRenamed("count", "records")
    )


def canonical_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast bronze columns to the silver schema. Failed casts become null."""
    typed_df = layers.cast_records(
        inputs.bronze(spark, data_dir), schemas.LINEAGE.names
    )
    return typed_df.select(*schemas.SILVER.names)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table, log its quality gate results, and read it back.

    Silver feeds everything downstream. It is typed, validated and deduplicated by transaction, and
    excludes the cardholder's name, address and job.
    """
    silver = batch.write_silver(Lake.scratch(spark), inputs.bronze(spark, data_dir))
    batch.check_silver(silver, batch.Inspection())
    return silver.read()


def gold_ml_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model input table, log its minimum row count check, and read it back.

    The table has no derived features. Their definitions are stored in the models to prevent
    training-serving skew.
    """
    silver = inputs.silver(spark, data_dir)
    table = batch.write_ml_input(Lake.scratch(spark), silver)
    batch.check_ml_input(table, batch.Inspection())
    return table.read()


def gold_fraud_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fraud counts, rates and amounts by category, hour and state, and read them back.

    The aggregates show where and when fraud is concentrated. Date is excluded from the grouping
    keys to keep groups large enough for meaningful rates.
    """
    return batch.write_fraud_analytics(
        Lake.scratch(spark), inputs.silver(spark, data_dir)
    ).read()


def batch_refresh(
    spark: SparkSession, data_dir: str, loaded_at: datetime = inputs.LOADED_AT
) -> DataFrame:
    """Run the batch pipeline up to silver, resume it to completion, and report each layer's volume.

    Transaction and fraud counts must match across silver and gold, even after an interrupted run.
    """
    landing = inputs.create_landing(spark, data_dir)
    lake = Lake.scratch(spark)
    batch.refresh(landing, lake, loaded_at, up_to="silver")
    batch.refresh(landing, lake, loaded_at)
    return batch.layer_volumes(lake)


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, loaded_at: datetime = inputs.LOADED_AT
) -> DataFrame:
    """Merge newly landed CSV files into silver and return the updated table.

    A small batch should not require a full rebuild.
    """
    lake = Lake.scratch(spark)
    silver = batch.write_silver(lake, inputs.bronze(spark, data_dir))
    upkeep.merge_landed_files(inputs.create_landing(spark, data_dir), lake, loaded_at)
    return silver.read()


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, loaded_at: datetime = inputs.LOADED_AT
) -> DataFrame:
    """Refresh gold incrementally, resume after an injected failure, and return the analytics table.

    For reconciliation, `ml_input_rows` counts the model input rows with the same category and hour.
    """
    landing = inputs.create_landing(spark, data_dir)
    lake = Lake.scratch(spark)
    silver = batch.write_silver(lake, inputs.bronze(spark, data_dir)).read()
    ml_input = batch.write_ml_input(lake, silver)
    batch.write_analytics_by_day(lake, layers.daily_fraud_totals(silver))
    with suppress(drills.InjectedStop):
        incremental.merge_and_refresh(
            landing, lake, loaded_at, after_silver=drills.stop_now
        )
    incremental.merge_and_refresh(landing, lake, loaded_at)

    join_key = struct("category", "hour").alias("cell")
    ml_input_df = ml_input.read().withColumn("hour", feature("hour"))
    counts_df = ml_input_df.groupBy(join_key).agg(count("*").alias("ml_input_rows"))
    analytics_df = lake.table(tables.FRAUD_ANALYTICS).read().select("*", join_key)
    return (
        analytics_df.join(counts_df, "cell", "left")
        .drop("cell")
        .fillna({"ml_input_rows": 0})
    )


def night_vs_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the gold aggregates into nighttime and daytime fraud rates."""
    return analytics.night_vs_day(
        layers.fraud_analytics(inputs.silver(spark, data_dir))
    )


def amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by transaction amount band."""
    return analytics.amount_bands(inputs.silver(spark, data_dir))


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean amount, city population and hour for fraudulent and legitimate transactions."""
    return analytics.class_profile(inputs.silver(spark, data_dir))


def select_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs for the transactions that analysts requested for review."""
    ids = read_table(spark, data_dir, "review_ids").select("transaction_id")
    bronze = prefilter_by_keys(inputs.bronze(spark, data_dir), "trans_num", ids)
    return layers.select_by_ids(layers.build_silver(bronze), ids)


def contract_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all model inputs in the scoring JSON format and read them back as typed columns.

    The round trip verifies that serialization is lossless.
    """
    path = f"{create_scratch_folder(spark, 'export')}/model_inputs"
    write_scoring_json(
        layers.select_scoring_input(inputs.silver(spark, data_dir)), path
    )
    return read_scoring_json(spark, path)
