"""Batch pipeline from CSV files to bronze, silver and gold, with quality gates between layers."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, struct, to_json, xxhash64

from cardsift.functions.clock import to_utc
from cardsift.operators import gates, layers
from cardsift.sources import tables
from cardsift.sources.csv_files import HISTORY_PREFIX, Landing
from cardsift.sources.lake import Lake, Table
from cardsift.sources.scratch import temporary_folder

log = logging.getLogger(__name__)

_BUILT_FROM_MARKER = ".built_from"
_BUILT_BY_DAY_MARKER = ".built_by_day"


@dataclass
class Inspection:
    """Evaluate quality gates and track their results. In `strict` mode, a failure aborts the run.

    If `record` is set, all checks from each gate's latest run are stored in that table.
    """

    expect: gates.Expectations = gates.Expectations()
    strict: bool = False
    verdicts: dict[str, bool] = field(default_factory=dict)
    record: Table | None = None

    def apply(self, gate: str, checks: DataFrame) -> None:
        if self.record:
            details = to_json(struct(*checks.drop("passed").columns)).alias("details")
            self.record.append(
                checks.select(lit(gate).alias("gate"), "passed", details), gate
            )
            checks = self.record.read(col(tables.LOAD_ID) == gate).drop("gate")
        self.verdicts[gate] = gates.evaluate_gate(gate, checks, self.strict)


def write_bronze(lake: Lake, records: DataFrame, loaded_at: datetime) -> Table:
    """Overwrite bronze with the well-formed CSV records, and the rejects table with the rest."""
    timestamped = layers.with_ingestion_timestamp(records, loaded_at)
    rejected = lake.table(tables.BRONZE_REJECTS)
    rejected.replace(timestamped.filter("reason IS NOT NULL"))
    count, lines = rejected.read().agg(F.count("*"), F.sum("lines")).first()
    if count:
        log.warning(
            "%d records (%d lines) are not loaded; see %s", count, lines, rejected.name
        )
    bronze = lake.table(tables.BRONZE)
    bronze.replace(timestamped.filter("reason IS NULL"))
    return bronze


def write_silver(lake: Lake, bronze: DataFrame) -> Table:
    """Overwrite the silver table with the valid, deduplicated transactions from `bronze`."""
    silver = lake.table(tables.SILVER)
    silver.replace(layers.build_silver(bronze))
    return silver


def write_ml_input(lake: Lake, silver: DataFrame) -> Table:
    """Overwrite the model training table."""
    table = lake.table(tables.ML_INPUT)
    table.replace(layers.ml_input(silver))
    return table


def write_fraud_analytics(lake: Lake, silver: DataFrame) -> Table:
    """Overwrite the aggregate table used for reporting."""
    table = lake.table(tables.FRAUD_ANALYTICS)
    table.replace(layers.fraud_analytics(silver))
    return table


def write_analytics_by_day(lake: Lake, daily_totals: DataFrame) -> None:
    """Like `write_fraud_analytics`, but also store the daily totals for incremental merges."""
    totals = lake.table(tables.DAILY_FRAUD_TOTALS)
    analytics = lake.table(tables.FRAUD_ANALYTICS)
    totals.replace(daily_totals)
    (totals.folder / _BUILT_BY_DAY_MARKER).touch()
    analytics.replace(layers.analytics_from_daily(totals.read()))
    (analytics.folder / _BUILT_BY_DAY_MARKER).touch()


def read_daily_totals(lake: Lake) -> DataFrame | None:
    """Read the daily totals behind the analytics table, or return None if missing or incomplete."""
    specs = tables.DAILY_FRAUD_TOTALS, tables.FRAUD_ANALYTICS
    is_complete = all(
        (lake.folder_of(spec) / _BUILT_BY_DAY_MARKER).exists() for spec in specs
    )
    return lake.table(tables.DAILY_FRAUD_TOTALS).read() if is_complete else None


def stored_schema_gate(table: Table, name: str) -> DataFrame:
    """Run the schema gate on the columns and partitioning reported by the catalog."""
    partition_cols = table.describe().get("partition_columns", [])
    return gates.schema_gate(name, table.spark.table(table.name), partition_cols)


def check_row_counts(
    landing: Landing, records: DataFrame, gate_runner: Inspection
) -> None:
    """Reconcile each history file's row count with the manifest, if there is one."""
    manifest = landing.declared_rows()
    if manifest is not None:
        expected = manifest.filter(col("file_path").startswith(HISTORY_PREFIX))
        actual = records.select(col("source_file").alias("file_path"))
        gate_runner.apply("row_counts", gates.row_count_gate(actual, expected))


def check_silver(silver: Table, gate_runner: Inspection) -> None:
    """Run the quality and schema gates on the stored silver table before gold is built."""
    gate_runner.apply("silver", gates.silver_gate(silver.read(), gate_runner.expect))
    gate_runner.apply("silver_schema", stored_schema_gate(silver, silver.spec.name))


def check_ml_input(table: Table, gate_runner: Inspection) -> None:
    """Check that the stored model input has enough rows to train on."""
    gate_runner.apply(
        "ml_input", gates.min_rows_gate(table.read(), gate_runner.expect.min_rows)
    )


def refresh(
    landing: Landing,
    lake: Lake,
    loaded_at: datetime,
    gate_runner: Inspection | None = None,
    up_to: str = "gold",
) -> dict[str, bool]:
    """Build the layers from the landing folder through `up_to`, and return the gate results.

    Each completed table gets a marker with its load time and source file fingerprint. A rerun with
    the same inputs builds only the missing tables but runs every gate again. All check results are
    stored in `gold.gate_checks`.
    """
    if up_to not in tables.LAYERS:
        raise ValueError(f"up_to must be one of {tables.LAYERS}")
    gate_runner = gate_runner or Inspection()
    gate_runner.verdicts.clear()
    gate_runner.record = lake.table(tables.GATE_CHECKS)
    files = landing.files()
    gate_runner.apply("source_layout", gates.source_layout_gate(files))
    fingerprint = files.agg(F.hex(bit_xor(xxhash64(*files.columns)))).first()[0]
    build_id = f"{to_utc(loaded_at):%Y%m%dT%H%M%S.%f}_{fingerprint}"

    def build_if_stale(spec: tables.TableSpec, write: Callable[[], object]) -> Table:
        table = lake.table(spec)
        marker = table.folder / f"{_BUILT_FROM_MARKER}_{build_id}"
        if marker.exists():
            log.info("%s is up to date", spec.name)
        else:
            write()
            marker.create()
        return table

    def load_bronze() -> None:
        with temporary_folder(lake.spark) as folder:
            records = landing.records(folder=folder)
            check_row_counts(landing, records, gate_runner)
            write_bronze(lake, records, loaded_at)

    bronze = build_if_stale(tables.BRONZE, load_bronze).read()
    if "row_counts" not in gate_runner.verdicts:
        rejected = lake.table(tables.BRONZE_REJECTS).read()
        existing_records = bronze.unionByName(rejected, allowMissingColumns=True)
        check_row_counts(landing, existing_records, gate_runner)
    if up_to == "bronze":
        return gate_runner.verdicts

    silver = build_if_stale(tables.SILVER, lambda: write_silver(lake, bronze))
    check_silver(silver, gate_runner)
    if up_to == "silver":
        return gate_runner.verdicts

    check_ml_input(
        build_if_stale(tables.ML_INPUT, lambda: write_ml_input(lake, silver.read())),
        gate_runner,
    )
    daily_totals = layers.daily_fraud_totals(silver.read())
    build_if_stale(
        tables.FRAUD_ANALYTICS, lambda: write_analytics_by_day(lake, daily_totals)
    )
    return gate_runner.verdicts


def layer_volumes(lake: Lake) -> DataFrame:
    """Count rows, transactions and frauds per layer. The last two match across silver and gold."""
    fraud_count = "count_if(is_fraud = 1)"
    measures = {
        "bronze": (tables.BRONZE, "count(*)", "bigint(NULL)"),
        "silver": (tables.SILVER, "count(*)", fraud_count),
        "gold.ml_input": (tables.ML_INPUT, "count(*)", fraud_count),
        "gold.fraud_analytics": (
            tables.FRAUD_ANALYTICS,
            "coalesce(sum(transactions), 0)",
            "coalesce(sum(frauds), 0)",
        ),
    }
    volumes = (
        lake.table(spec).read().selectExpr(f"'{layer}'", "count(*)", *count_exprs)
        for layer, (spec, *count_exprs) in measures.items()
    )
    return reduce(DataFrame.union, volumes).toDF(
        "layer", "row_count", "transactions", "frauds"
    )
