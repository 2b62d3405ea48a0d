"""Incrementally load new files into silver and both gold tables, refreshing only changed dates."""

import uuid
from collections.abc import Callable, Collection
from datetime import date, datetime

from cardsift.functions.clock import is_in_dates
from cardsift.operators import layers
from cardsift.plans import batch, upkeep
from cardsift.sources import tables
from cardsift.sources.csv_files import Landing
from cardsift.sources.lake import Lake
from cardsift.sources.scratch import materialize, temporary_folder

# Marker files list the dates pending a gold refresh. They live in the analytics table's folder,
# which is fully overwritten as the last step, so a successful refresh clears them.
_PENDING_REFRESH_PREFIX = ".owed-"


def merge_and_refresh(
    landing: Landing,
    lake: Lake,
    loaded_at: datetime,
    after_silver: Callable[[], None] = lambda: None,
) -> list[date]:
    """Merge new CSV files into silver, refresh gold, and return the refreshed dates.

    Pending dates are recorded before silver changes, so the next run can resume an interrupted one.
    """
    marker_dir = lake.table(tables.FRAUD_ANALYTICS).folder

    def mark_pending(dates: Collection[date]) -> None:
        (marker_dir / f"{_PENDING_REFRESH_PREFIX}{uuid.uuid4().hex}").create(
            " ".join(map(str, dates))
        )

    upkeep.merge_landed_files(landing, lake, loaded_at, before_change=mark_pending)
    after_silver()
    pending = " ".join(
        (marker_dir / name).read_text()
        for name in marker_dir.names()
        if name.startswith(_PENDING_REFRESH_PREFIX)
    )
    dates = sorted(set(map(date.fromisoformat, pending.split())))
    if dates:
        _refresh_ml_input(lake, dates)
        _refresh_analytics(lake, dates)
    return dates


def _refresh_ml_input(lake: Lake, dates: list[date]) -> None:
    silver = lake.table(tables.SILVER)
    updated_df = layers.ml_input(silver.read(silver.on_days(dates)))
    lake.table(tables.ML_INPUT).rewrite_days(updated_df, dates)


def _refresh_analytics(lake: Lake, dates: list[date]) -> None:
    """Re-aggregate the given dates, reusing the exact daily totals stored for all other dates."""
    silver = lake.table(tables.SILVER)
    stored_totals = batch.read_daily_totals(lake)
    if stored_totals is None:
        batch.write_analytics_by_day(lake, layers.daily_fraud_totals(silver.read()))
        return
    updated_totals = layers.daily_fraud_totals(silver.read(silver.on_days(dates)))
    totals = stored_totals.filter(
        ~is_in_dates(tables.TRANSACTION_DATE_PARTITION.name, dates)
    ).unionByName(updated_totals)
    with temporary_folder(lake.spark) as folder:
        batch.write_analytics_by_day(lake, materialize(totals, folder))
