"""Reports on an existing lake. Time-bounded reports scan only the relevant partitions or loads."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardsift.functions.clock import days_before, timestamp_literal
from cardsift.operators import analytics, audits, monitoring, unified
from cardsift.plans.batch import layer_volumes
from cardsift.sources.lake import Lake
from cardsift.sources.tables import (
    BRONZE,
    ERRORS,
    FRAUD_ANALYTICS,
    LABELS,
    LIVE,
    ML_INPUT,
    SILVER,
    UNIFIED_VIEW,
    TableSpec,
)

Report = Callable[[Lake, datetime], DataFrame]


def transactions_between(lake: Lake, start: datetime, end: datetime) -> DataFrame:
    """Return the batch and streaming transactions within a time range.

    All live partitions are scanned, because deduplication may keep a record outside the range.
    """
    silver = lake.table(SILVER)
    history = silver.read(
        silver.during(timestamp_literal(start), timestamp_literal(end))
    )
    live = lake.table(LIVE).read()
    live = unified.prefilter_keys_in_range(
        live, "transaction_id", live["transaction_ts"], start, end
    )
    return unified.time_slice(unified.unified_transactions(history, live), start, end)


def recent_errors(lake: Lake, now: datetime, days_back: int = 1) -> DataFrame:
    """Summarize stream records rejected in the last `days_back` days, by reason."""
    errors = lake.table(ERRORS)
    since = lit(days_before(now, days_back)).cast("timestamp")
    return monitoring.errors_by_reason(
        errors.read(errors.during(since)), now, days_back
    )


def _read_source(lake: Lake, source: TableSpec | str) -> DataFrame:
    if source == UNIFIED_VIEW:
        return unified.unified_transactions(
            _read_source(lake, SILVER), _read_source(lake, LIVE)
        )
    return lake.table(source).read()


def _make_report(
    operator: Callable[..., DataFrame], *sources: TableSpec | str
) -> Report:
    return lambda lake, _: operator(*(_read_source(lake, source) for source in sources))


def _recent(
    operator: Callable[..., DataFrame], minutes: int, *sources: TableSpec
) -> Report:
    def run_report(lake: Lake, now: datetime) -> DataFrame:
        lookback = timedelta(minutes=minutes)
        inputs = (
            table.read(table.recent(now - lookback))
            for table in map(lake.table, sources)
        )
        return operator(*inputs, now, span=lookback)

    return run_report


REPORTS: dict[str, Report] = {
    "layer_volumes": lambda lake, _: layer_volumes(lake),
    "lineage_summary": _make_report(audits.lineage_summary, BRONZE),
    "label_domain": _make_report(audits.label_domain, BRONZE),
    "cleaning_preview": _make_report(audits.cleaning_preview, BRONZE),
    "clock_skew_audit": _make_report(audits.clock_skew_audit, BRONZE),
    "silver_rule_failures": _make_report(audits.rule_failures, BRONZE),
    "load_reconciliation": _make_report(audits.load_reconciliation, BRONZE, SILVER),
    "silver_quality": _make_report(analytics.silver_quality, SILVER),
    "amount_bands": _make_report(analytics.amount_bands, SILVER),
    "class_profile": _make_report(analytics.class_profile, SILVER),
    "ml_input_summary": _make_report(analytics.ml_input_summary, ML_INPUT),
    "night_vs_day": _make_report(analytics.night_vs_day, FRAUD_ANALYTICS),
    "origin_summary": _make_report(unified.origin_summary, UNIFIED_VIEW),
    "seam_continuity": _make_report(unified.seam_continuity, UNIFIED_VIEW),
    "duplicate_audit": _make_report(unified.duplicate_audit, LIVE, UNIFIED_VIEW),
    "live_fraud_analytics": _make_report(
        analytics.live_fraud_analytics, UNIFIED_VIEW, LABELS
    ),
    "stream_latency": _recent(monitoring.latency, 10, LIVE),
    "throughput_per_minute": _recent(monitoring.throughput_per_minute, 30, LIVE),
    "latest_arrivals": _recent(monitoring.latest_arrivals, 5, LIVE),
    "stream_freshness": _recent(monitoring.freshness, 5, LIVE, ERRORS),
    "errors_by_reason": recent_errors,
}
