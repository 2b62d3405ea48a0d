"""Streaming query runner for sinks that write each micro-batch exactly once."""

import logging
import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsift.sources.files import Location

log = logging.getLogger(__name__)

# Errors that a write raises while its query is being stopped.
_SHUTDOWN_ERROR_PATTERN = re.compile(
    "InterruptedException|ClosedByInterrupt|InterruptedIO|SPARK_JOB_CANCELLED"
)


@dataclass(frozen=True)
class Run:
    """Checkpoint, trigger and retry settings for a streaming query.

    With an `interval` such as '1 minute', the query runs until stopped; otherwise it processes the
    available data and terminates. `after_write` is called with each batch's load ID after the batch
    is written but before it is committed. A failed write is retried after each delay in
    `retry_waits` (in seconds), and fails the query once the retries are exhausted.
    """

    checkpoint: str
    interval: str | None = None
    after_write: Callable[[str], None] | None = None
    retry_waits: tuple[float, ...] = (0.5, 2, 8)

    def attempt[T](self, step: Callable[..., T], *args: object) -> T:
        """Call `step` with retries. Sinks are idempotent, so retries do not create duplicates."""
        for delay in self.retry_waits:
            try:
                return step(*args)
            except (OSError, Py4JJavaError, PySparkException) as error:
                if _SHUTDOWN_ERROR_PATTERN.search(str(error)):
                    raise
                log.warning(
                    "a write failed and is tried again in %g s: %.300s", delay, error
                )
                time.sleep(delay)
        return step(*args)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    run: Run,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch` with a stable load ID.

    Spark replays a batch that was written but not committed, and the replay gets the same load ID.
    Batch IDs restart with each new checkpoint, so the load ID also identifies the checkpoint.
    """
    stream_id = _get_or_create_stream_id(
        Location(stream_df.sparkSession, run.checkpoint)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"{stream_id}_{batch_id}"
        run.attempt(write_batch, batch_df, load_id)
        if run.after_write:
            run.after_write(load_id)

    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", run.checkpoint).start()


def start_with_step_retries(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, str], None], run: Run
) -> StreamingQuery:
    """Like `start`, for a `write_batch` that retries its own steps with `run.attempt`.

    Batch-level retries are disabled, so only the failed step is retried, not the earlier ones.
    """
    return start(stream_df, write_batch, replace(run, retry_waits=()))


def _get_or_create_stream_id(checkpoint_dir: Location) -> str:
    id_file = checkpoint_dir / "stream_id"
    if not id_file.exists():
        id_file.create(uuid.uuid4().hex[:16])
    return id_file.read_text()
