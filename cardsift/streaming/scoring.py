"""Streaming job that serves scoring requests. The model is loaded once, at startup."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsift.models import scoring
from cardsift.models.registry import Registry
from cardsift.sources.lake import Table
from cardsift.streaming.runner import Run, start


def start_replies(
    requests_df: DataFrame,
    registry: Registry,
    replies_table: Table,
    run: Run,
    version: int | None = None,
) -> StreamingQuery:
    """Append one reply to `replies_table` for each incoming scoring request."""
    return start(
        scoring.answer_requests(registry.load(version), requests_df),
        replies_table.append,
        run,
    )
