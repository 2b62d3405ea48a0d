"""Data quality audits of the raw records and the effects of cleaning them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from cardsift import schemas
from cardsift.functions import conversions, rules
from cardsift.operators import events, layers, requests
from cardsift.operators.ranking import top
from cardsift.operators.shaping import explode_variants

SECONDS_PER_DAY = 86400
DAYS_PER_YEAR = 365.25


def lineage_summary(bronze: DataFrame) -> DataFrame:
    """Return the row count and earliest ingestion time of each bronze source file."""
    return bronze.groupBy("source_file").agg(
        F.count("*").alias("row_count"),
        F.min("ingestion_timestamp").alias("first_loaded_at"),
    )


def label_domain(bronze: DataFrame) -> DataFrame:
    """Return the row count for each distinct raw `is_fraud` value."""
    by_label = bronze.groupBy(col("is_fraud").alias("raw_label"))
    return by_label.agg(F.count("*").alias("row_count")).orderBy("raw_label")


def cleaning_preview(bronze: DataFrame, count: int = 5) -> DataFrame:
    """Return raw and cleaned values for the first `count` rows, by source file and row ID."""
    raw_cols = ["trans_date_trans_time", "amt", "merchant"]
    first_rows = top(
        bronze, count, ["source_file", conversions.to_integer("row_id"), *raw_cols]
    )
    canonical_cols = conversions.canonical_columns()
    cleaned_cols = [
        canonical_cols[name].alias(name)
        for name in ("transaction_ts", "amount", "merchant_name")
    ]
    return first_rows.select("place", *raw_cols, *cleaned_cols)


def clock_skew_audit(bronze: DataFrame) -> DataFrame:
    """Summarize how far `unix_time` lags the transaction timestamp, for rows that have both."""
    transaction_seconds = unix_seconds(
        conversions.to_timestamp("trans_date_trans_time")
    )
    skew = transaction_seconds - conversions.to_integer("unix_time").cast(
        "decimal(19,0)"
    )
    skew_counts = bronze.groupBy(skew.alias("seconds")).agg(
        F.count("*").alias("records")
    )

    seconds = col("seconds")
    days = seconds.cast("double") / SECONDS_PER_DAY
    rows_compared = F.sum(when(seconds.isNotNull(), col("records")))
    mean_seconds = F.sum(seconds * col("records")).cast("double") / rows_compared
    return skew_counts.agg(
        coalesce(rows_compared, lit(0)).alias("rows_compared"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
        count_distinct(F.round(days, 6)).alias("distinct_skews"),
        (mean_seconds / SECONDS_PER_DAY / DAYS_PER_YEAR).alias("mean_years"),
    )


def rule_failures(bronze: DataFrame) -> DataFrame:
    """For each batch rule, count the rows that fail it and the rows that fail only that rule."""
    rule_names = list(rules.BATCH_RULES)
    violation_flags = [
        rules.violates_rule(rule).alias(name)
        for name, rule in rules.BATCH_RULES.items()
    ]
    single_violation_sql = f"{' + '.join(f'int({name})' for name in rule_names)} = 1"
    counts = (
        layers.cast_records(bronze)
        .select(*violation_flags)
        .selectExpr(
            *(f"count_if({name}) AS failing_{name}" for name in rule_names),
            *(
                f"count_if({name} AND {single_violation_sql}) AS sole_{name}"
                for name in rule_names
            ),
        )
    )
    report = (
        {
            "rule_name": name,
            "failing_rows": col(f"failing_{name}"),
            "sole_failures": col(f"sole_{name}"),
        }
        for name in rule_names
    )
    return explode_variants(counts, report)


def load_reconciliation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile bronze with silver, counting invalid, duplicate and retained rows per source file."""
    bronze_status = layers.cast_records(bronze, ["source_file"]).select(
        "source_file",
        when(rules.valid_for_batch(), "valid").otherwise("invalid").alias("fate"),
    )
    silver_status = silver.select("source_file", lit("kept").alias("fate"))
    return (
        bronze_status.unionByName(silver_status)
        .groupBy("source_file")
        .agg(
            expr("count_if(fate != 'kept') AS bronze_rows"),
            expr("count_if(fate = 'invalid') AS invalid_rows"),
            expr(
                "count_if(fate = 'valid') - count_if(fate = 'kept') AS duplicate_rows"
            ),
            expr("count_if(fate = 'kept') AS kept_rows"),
        )
    )


def validator_agreement(records: DataFrame) -> DataFrame:
    """Count numbered source records by their batch, stream and scoring validation results.

    A JSON round trip preserves strings, so all three validators run on the raw fields in one pass.
    """
    raw = records.select(
        "record_no", struct(*schemas.EVENT_FIELDS, "is_fraud").alias("raw")
    )

    passthrough_cols = ["record_no", "raw"]
    validated = layers.cast_records(
        raw.select(*passthrough_cols, "raw.*"), passthrough_cols
    )
    validated = validated.withColumn("batch_ok", rules.valid_for_batch())

    passthrough_cols.append("batch_ok")
    event_input = validated.selectExpr(*passthrough_cols, "true AS is_object", "raw.*")
    event_input = event_input.withColumn("missing_fields", rules.missing_event_fields())
    validated = events.validate_events(event_input, passthrough_cols).withColumn(
        "stream_ok", isnull("error_reason")
    )

    passthrough_cols.append("stream_ok")
    request_fields = (
        f"raw.{conversions.SOURCE_FIELD[c]} AS {c}" for c in schemas.SCORING_INPUT.names
    )
    validated = requests.cast_request_fields(
        validated.selectExpr(*passthrough_cols, "true AS is_object", *request_fields),
        passthrough_cols,
    )
    validated = validated.withColumn("scoring_ok", rules.request_violations().isNull())

    return validated.groupBy("batch_ok", "stream_ok", "scoring_ok").agg(
        F.count("*").alias("records"), F.min("record_no").alias("first_record_no")
    )


def formula_equivalence(
    df: DataFrame, baseline: Column, candidates: Mapping[str, Column]
) -> DataFrame:
    """For each candidate formula, count the rows on which it differs from the baseline."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        array(*(count_if(~c.eqNullSafe(baseline)) for c in candidates.values())).alias(
            "differ"
        ),
    )
    report = (
        {
            "formula": name,
            "row_count": col("row_count"),
            "differing_rows": col("differ")[index],
            "equivalent": col("differ")[index] == 0,
        }
        for index, name in enumerate(candidates)
    )
    return explode_variants(counts, report)
