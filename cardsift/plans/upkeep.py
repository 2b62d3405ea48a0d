"""Lake maintenance: provisioning, incremental merges and retention."""

import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame

from cardsift import schemas
from cardsift.functions.clock import days_before
from cardsift.operators import feedback, layers, unified
from cardsift.sources import tables
from cardsift.sources.csv_files import Landing
from cardsift.sources.lake import Lake
from cardsift.sources.scratch import temporary_folder
from cardsift.sources.upsert import upsert

log = logging.getLogger(__name__)

ERROR_RETENTION_DAYS = 30


def provision(lake: Lake) -> None:
    """Create the layers, both stream tables and the unified view, preserving existing data."""
    for layer in tables.LAYERS:
        lake.create_layer(layer)
    lake.table(tables.ERRORS)
    live_sql = f"({lake.table(tables.LIVE).visible_sql()})"
    query = unified.unified_view_sql(lake.table(tables.SILVER).name, live_sql)
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {lake.catalog_name(tables.UNIFIED_VIEW)} AS {query}"
    )


def merge_landed_files(
    landing: Landing,
    lake: Lake,
    loaded_at: datetime,
    before_change: Callable[[set[date]], None] | None = None,
) -> list[date]:
    """Upsert new CSV files into the silver table and return the changed partition dates.

    As in a full rebuild, deduplication keeps the earliest ingested record for each transaction.
    """
    with temporary_folder(lake.spark) as folder:
        records = layers.with_ingestion_timestamp(
            landing.records(folder=folder), loaded_at
        )
        if rejected_count := records.filter("reason IS NOT NULL").count():
            log.warning(
                "%d CSV records in %s cannot be loaded", rejected_count, landing.folder
            )
        incoming = layers.build_silver(records.filter("reason IS NULL"))
        silver = lake.table(tables.SILVER)
        order_cols = schemas.LINEAGE.names
        return upsert(
            silver, incoming, "transaction_id", order_cols, "least", before_change
        )


def merge_labels(lake: Lake, batch_df: DataFrame) -> list[date]:
    """Upsert a batch of dispute outcomes into the label table and return the changed dates.

    Batches may arrive out of order or be replayed. The table is partitioned by label date, so a
    daily batch rewrites only its own partition and those containing labels it supersedes.
    """
    incoming = feedback.latest_labels(batch_df)
    labels = lake.table(tables.LABELS)
    return upsert(
        labels, incoming, "transaction_id", feedback.LABEL_ORDER, keep="greatest"
    )


def expire_errors(
    lake: Lake, now: datetime, retention_days: int = ERROR_RETENTION_DAYS
) -> list[date]:
    """Drop error table partitions older than `retention_days` and return their dates."""
    return lake.table(tables.ERRORS).expire_before(days_before(now, retention_days))
