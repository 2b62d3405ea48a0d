"""Shared query inputs and default timestamps."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cardsift import schemas
from cardsift.models import training
from cardsift.models.model import LABEL
from cardsift.models.registry import Registry
from cardsift.operators import layers, unified
from cardsift.sources.csv_files import Landing
from cardsift.sources.datasets import read_table
from cardsift.sources.scratch import materialize, create_scratch_folder

# Use fixed timestamps instead of the wall clock to keep query results reproducible.
LOADED_AT = datetime(2026, 2, 1, tzinfo=timezone.utc)
NOW = datetime(2026, 3, 16, 12, tzinfo=timezone.utc)
SENT_AT = datetime(2026, 3, 17, tzinfo=timezone.utc)

LABELLED_INPUT = (*schemas.SCORING_INPUT.names, LABEL)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical bronze transactions, with source fields as raw strings."""
    return read_table(spark, data_dir, "bronze_transactions")


def silver(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = schemas.SILVER.names
) -> DataFrame:
    """Build silver from the historical transactions, for queries that read it only once."""
    return layers.build_silver(bronze(spark, data_dir), columns)


def materialize_silver(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = LABELLED_INPUT
) -> DataFrame:
    """Materialize the given silver columns, for queries that read them multiple times."""
    return materialize(silver(spark, data_dir, columns))


def load_unified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union silver with the stored live transactions, deduplicated by earliest arrival."""
    live = read_table(spark, data_dir, "stream_transactions")
    return unified.unified_transactions(silver(spark, data_dir), live)


def create_landing(
    spark: SparkSession, data_dir: str, table: str = "csv_records"
) -> Landing:
    """Create a scratch landing zone and unpack a table of CSV records into it as files."""
    landing = Landing(spark, create_scratch_folder(spark, "landing"))
    landing.unpack(read_table(spark, data_dir, table))
    return landing


def deployed(spark: SparkSession, data_dir: str) -> Registry:
    """Train a boosted model on historical data and return a new registry with it as version 1."""
    training_data = training.training_set(materialize_silver(spark, data_dir))
    registry = Registry(spark, create_scratch_folder(spark, "models"))
    registry.export(training.train_boosted(training_data))
    return registry
