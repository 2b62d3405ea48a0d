"""The end-to-end live ingestion pipeline as a single streaming job."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsift.models.model import FraudModel
from cardsift.models.scoring import score_events
from cardsift.operators import resends
from cardsift.sources import tables
from cardsift.sources.lake import Lake
from cardsift.streaming import ingest
from cardsift.streaming.runner import Run


def start_live_ingest(
    messages: DataFrame,
    lake: Lake,
    run: Run,
    drop_resends: bool = False,
    constraints: Mapping[str, Column] | None = None,
    model: FraudModel | None = None,
) -> StreamingQuery:
    """Clean messages, route them to the stream and error tables, and record per-batch counts.

    Any combination of options is allowed. `drop_resends` deduplicates messages in arrival order
    before cleaning. Rows that violate `constraints` go to the error table. With a `model`, each
    accepted row is also written to the scored table with its score and decision.
    """
    routing = ingest.Routing(
        lake.table(tables.LIVE),
        lake.table(tables.ERRORS),
        constraints or {},
        {lake.table(tables.SCORED_LIVE): partial(score_events, model)} if model else {},
        lake.table(tables.BATCH_COUNTS),
    )
    if not drop_resends:
        return ingest.start_ingest(messages, routing, run)
    dedup_table = lake.table(tables.FIRST_SENDS)
    return ingest.start_dedup(
        messages, dedup_table, run, order=resends.AS_RECEIVED, then=routing
    )
