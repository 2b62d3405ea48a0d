"""Fault injection for recovery tests: replay recorded rows, interrupt the stream and restart it."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsift.operators.splits import split_into_loads
from cardsift.sources.feeds import Feed
from cardsift.sources.files import Location
from cardsift.sources.lake import Lake, Table
from cardsift.sources.tables import ERRORS, TableSpec
from cardsift.streaming.runner import Run


class InjectedStop(Exception):
    """Simulates a crash at a critical point, such as between writing and committing a batch."""


def stop_now(*_: object) -> None:
    raise InjectedStop


class FaultInjectingLake(Lake):
    """A lake whose error table fails its first append, leaving a batch partially written."""

    def table(self, spec: TableSpec) -> Table:
        table = super().table(spec)
        return (
            _FailOnceTable(spec, table.name, table.folder) if spec == ERRORS else table
        )


class _FailOnceTable(Table):
    failed = False

    def append(
        self, df: DataFrame, load_id: str, latest_micros: int | None = None
    ) -> None:
        if not self.failed:
            self.failed = True
            raise OSError(f"a planned failure to write {self.name}")
        super().append(df, load_id, latest_micros)


def run_until_first_write(
    start_job: Callable[[Run], StreamingQuery],
    checkpoint_dir: str,
    before_stop: Callable[[], None] = lambda: None,
) -> None:
    """Stop a stream between writing and committing its first batch, so that Spark replays it."""
    written_load_ids = []

    def inject_stop(load_id: str) -> None:
        before_stop()
        written_load_ids.append(load_id)
        raise InjectedStop(load_id)

    try:
        start_job(Run(checkpoint_dir, after_write=inject_stop)).awaitTermination()
    except StreamingQueryException:
        if not written_load_ids:
            raise


def run_with_restart(
    start_job: Callable[[DataFrame, Run], StreamingQuery],
    recorded_df: DataFrame,
    folder: Location,
) -> None:
    """Replay `recorded_df` through a job in arrival order, with one restart partway through.

    When the job stops, the first third is written but uncommitted, and the second has arrived but
    is unread. The last third arrives while the job is down.
    """
    feed = Feed(recorded_df.sparkSession, folder / "feed", recorded_df.schema)
    checkpoint_dir = f"{folder}/progress"
    uncommitted_df, unread_df, downtime_df = split_into_loads(
        recorded_df, "received_at", 3
    )
    feed.deliver(uncommitted_df)
    run_until_first_write(
        lambda run: start_job(feed.stream(), run),
        checkpoint_dir,
        lambda: feed.deliver(unread_df),
    )
    feed.deliver(downtime_df)
    start_job(feed.stream(), Run(checkpoint_dir)).awaitTermination()
