"""Audits of the raw historical data and data quality gates for each layer."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardsift.functions.features import feature
from cardsift.operators import analytics, audits, gates, layers
from cardsift.plans import batch
from cardsift.queries import inputs
from cardsift.sources import tables
from cardsift.sources.datasets import read_table
from cardsift.sources.lake import Lake


def silver_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that fail each validation rule.

    Silver drops invalid rows silently, so this audit reports them.
    """
    return audits.rule_failures(inputs.bronze(spark, data_dir))


def cleaning_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw rows alongside their cleaned values.

    Useful for checking formats before an expensive full run.
    """
    return audits.cleaning_preview(inputs.bronze(spark, data_dir))


def lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bronze source files with their row counts and first ingestion times.

    A holdout file in this list indicates data leakage: models would be tested on training data.
    """
    return audits.lineage_summary(inputs.bronze(spark, data_dir))


def label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per distinct raw label value, including values that silver would drop."""
    return audits.label_domain(inputs.bronze(spark, data_dir))


def clock_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the clock skew between the two raw time columns.

    The epoch column is years behind. Deriving ages from it would silently understate every
    cardholder's age.
    """
    return audits.clock_skew_audit(inputs.bronze(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts per source file.

    Invalid, duplicate and retained rows sum to the number of rows loaded.
    """
    silver = inputs.silver(spark, data_dir, ["source_file"])
    return audits.load_reconciliation(inputs.bronze(spark, data_dir), silver)


def validator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch, stream and scoring validation results on the holdout records.

    Records accepted by one path but rejected by another cause training-serving skew.
    """
    return audits.validator_agreement(
        read_table(spark, data_dir, "holdout_transactions")
    )


def age_formula_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the age feature with an equivalent formula and, as a control, with an incorrect one.

    A replacement feature formula must match the original on every historical row.
    """
    year_diff = expr("year(transaction_ts) - year(customer_dob)")
    before_birthday = expr(
        "int(date_format(transaction_ts, 'MMdd') < date_format(customer_dob, 'MMdd'))"
    )
    silver = inputs.silver(spark, data_dir, ["transaction_ts", "customer_dob"])
    candidates = {
        "text_birthday": year_diff - before_birthday,
        "year_difference": year_diff,
    }
    return audits.formula_equivalence(silver, feature("age"), candidates)


def row_count_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source file's row count against the count declared by its producer.

    A file truncated in transit still parses, so only the row count reveals the problem.
    """
    records = read_table(spark, data_dir, "csv_records")
    return gates.row_count_gate(
        records.filter("record_no != 0"), records.filter("record_no = 0")
    )


def source_layout_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landing folder's history and holdout layout using file names and sizes."""
    return gates.source_layout_gate(inputs.create_landing(spark, data_dir).files())


def silver_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row data quality summary of silver."""
    return analytics.silver_quality(inputs.silver(spark, data_dir))


def silver_gate(
    spark: SparkSession,
    data_dir: str,
    expectations: gates.Expectations = gates.Expectations(),
) -> DataFrame:
    """Run the four quality checks that silver must pass before gold is built.

    The minimum row count is needed because an empty table would pass the defect checks.
    """
    columns = ["transaction_id", "transaction_ts", "merchant_name"]
    return gates.silver_gate(inputs.silver(spark, data_dir, columns), expectations)


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three layers and check their schemas and partitioning; bronze is expected to fail."""
    lake = Lake.scratch(spark)
    bronze = lake.table(tables.BRONZE)
    bronze.replace(inputs.bronze(spark, data_dir))
    silver = batch.write_silver(lake, bronze.read())
    ml_input = batch.write_ml_input(lake, silver.read())
    layer_tables = {"bronze": bronze, "silver": silver, "gold.ml_input": ml_input}
    checks = (
        batch.stored_schema_gate(table, name) for name, table in layer_tables.items()
    )
    return reduce(DataFrame.unionByName, checks)


def ml_input_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the model input as a sanity check before training."""
    return analytics.ml_input_summary(layers.ml_input(inputs.silver(spark, data_dir)))
