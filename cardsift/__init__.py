"""Card fraud analytics on Spark: batch layers, streaming ingestion, models and quality checks."""

from cardsift.session import build_session, prepare
from cardsift.sources.lake import Lake

__all__ = ["Lake", "build_session", "prepare"]
