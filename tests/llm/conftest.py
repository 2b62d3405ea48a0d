"""Fixtures for the corpus operators."""

import pytest

from cardsift.llm.lookups import BROADCAST_SETTING, MAX_BROADCAST_BYTES
from cardsift.session import setting


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test once with broadcast joins and once with shuffle joins."""
    broadcast_threshold = MAX_BROADCAST_BYTES if request.param == "broadcast" else -1
    with setting(spark, BROADCAST_SETTING, str(broadcast_threshold)):
        yield
