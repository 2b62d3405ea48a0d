"""Data quality gates. Each returns one row per check, with a non-null `passed` column."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    to_date,
    when,
)

from cardsift.operators.analytics import quality_aggregates, time_range_aggregates
from cardsift.operators.shaping import explode_variants, alias_columns
from cardsift.schemas import MODEL_INPUTS
from cardsift.sources.csv_files import HISTORY_PREFIX, HOLDOUT_PREFIX
from cardsift.sources.tables import TRANSACTION_DATE_PARTITION

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (*MODEL_INPUTS, "is_fraud")
# The raw `unix_time` column lags by seven years, so no similarly named column may reach a model.
FORBIDDEN_NAME_PART = "unix"
# Maximum number of checks logged per gate. Failed checks are listed first.
MAX_LOGGED_CHECKS = 20


@dataclass(frozen=True)
class Expectations:
    """Requirements for complete history data: over `min_rows` rows, all before `holdout_start`."""

    min_rows: int = 1_200_000
    holdout_start: date = date(2020, 7, 1)


class GateFailed(Exception):
    """Raised when a quality gate fails in strict mode."""


def evaluate_gate(gate_name: str, checks: DataFrame, strict: bool = False) -> bool:
    """Log and return whether all checks passed. In strict mode, failure raises `GateFailed`."""
    logged_checks = [
        row.asDict() for row in checks.orderBy("passed").take(MAX_LOGGED_CHECKS)
    ]
    failures = [check for check in logged_checks if not check["passed"]]
    if not failures:
        log.info("gate %s passed: %s", gate_name, logged_checks)
        return True
    failure_count = (
        len(failures)
        if len(failures) < MAX_LOGGED_CHECKS
        else checks.filter("NOT passed").count()
    )
    message = f"gate {gate_name} failed {failure_count} checks: {failures}{' ...' * (failure_count > len(failures))}"
    if strict:
        raise GateFailed(message)
    log.warning("%s", message)
    return False


def source_layout_gate(files: DataFrame) -> DataFrame:
    """Check that history and holdout both have CSV files and, to detect a swap, history is larger."""
    aggregates = []
    for split, prefix in (("history", HISTORY_PREFIX), ("holdout", HOLDOUT_PREFIX)):
        is_split_csv = col("file_path").startswith(prefix) & col("file_path").endswith(
            ".csv"
        )
        total_bytes = coalesce(F.sum(when(is_split_csv, col("bytes"))), lit(0))
        aggregates += [
            count_if(is_split_csv).alias(f"{split}_files"),
            total_bytes.alias(f"{split}_bytes"),
        ]
    passed = expr(
        "history_files > 0 AND holdout_files > 0 AND history_bytes > holdout_bytes"
    )
    return files.agg(*aggregates).withColumn("passed", passed)


def row_count_gate(records: DataFrame, declared_counts: DataFrame) -> DataFrame:
    """Check each file's record count against the count its sender declared, to detect truncation."""
    combined = records.selectExpr("file_path", "true AS is_record").unionByName(
        declared_counts.select("file_path", "declared_rows"), allowMissingColumns=True
    )
    counts = combined.groupBy("file_path").agg(
        count("is_record").alias("observed_rows"),
        F.max("declared_rows").alias("expected_rows"),
    )
    return counts.withColumn("passed", expr("observed_rows <=> expected_rows"))


def _build_check(
    name: str, observed: Column, expected: object, passed: Column
) -> dict[str, object]:
    return {
        "check_name": name,
        "observed": observed.cast("string"),
        "expected": str(expected),
        "passed": coalesce(passed, lit(False)),
    }


def _min_rows_check(min_rows: int) -> dict[str, object]:
    return _build_check(
        "min_rows", col("row_count"), min_rows, col("row_count") > min_rows
    )


def min_rows_gate(df: DataFrame, min_rows: int) -> DataFrame:
    """Check that a table has strictly more than `min_rows` rows."""
    return explode_variants(
        df.agg(count("*").alias("row_count")), [_min_rows_check(min_rows)]
    )


def silver_gate(
    silver: DataFrame, expectations: Expectations = Expectations()
) -> DataFrame:
    """Check silver before building gold: row count, unique IDs, leftover prefixes, holdout leakage."""
    duplicate_count = col("duplicates")
    leftover_prefix_count = col("leftover_prefixes")
    last_date = to_date("last_ts")
    checks = [
        _min_rows_check(expectations.min_rows),
        _build_check("duplicates", duplicate_count, 0, duplicate_count == 0),
        _build_check(
            "leftover_prefixes", leftover_prefix_count, 0, leftover_prefix_count == 0
        ),
        _build_check(
            "last_date",
            last_date,
            expectations.holdout_start,
            last_date < expectations.holdout_start,
        ),
    ]
    return explode_variants(
        silver.agg(
            count("*").alias("row_count"),
            *quality_aggregates(),
            *time_range_aggregates(),
        ),
        checks,
    )


def schema_gate(
    table_name: str, df: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Check that a table has the model inputs and label, no forbidden columns, and date partitions."""
    missing_cols = [name for name in REQUIRED_COLUMNS if name not in df.columns]
    forbidden_cols = [
        name for name in df.columns if FORBIDDEN_NAME_PART in name.lower()
    ]
    date_partitioned = TRANSACTION_DATE_PARTITION.name in partition_columns
    report = {
        "table_name": table_name,
        "missing_columns": ",".join(missing_cols),
        "forbidden_columns": ",".join(forbidden_cols),
        "date_partitioned": date_partitioned,
        "row_count": count("*"),
        "passed": date_partitioned and not missing_cols and not forbidden_cols,
    }
    return df.agg(*alias_columns(report))
