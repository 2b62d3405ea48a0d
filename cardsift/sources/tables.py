"""Lake table definitions: names, schemas and storage layout."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from cardsift import schemas

LAYERS = ("bronze", "silver", "gold")
LOAD_ID = "load_id"


@dataclass(frozen=True)
class DatePartition:
    """A partition column that holds the UTC date of a timestamp column."""

    name: str
    of: str


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a table.

    An `appended` table is also partitioned by load ID, so a replayed load overwrites itself instead
    of creating duplicates. Streams reject rows with a null in any `required` column. Each load
    records its maximum value of the `clock` timestamp column. Upserts into an `indexed` table use a
    key index. Each row group is read by one task, so a small `row_group_bytes` increases parallelism
    for rows that are expensive to process.
    """

    name: str
    schema: StructType
    day: DatePartition | None = None
    cluster_by: tuple[str, ...] = ()
    appended: bool = False
    required: tuple[str, ...] = ()
    clock: str | None = None
    indexed: bool = False
    row_group_bytes: int | None = None

    @property
    def partitions(self) -> StructType:
        columns = {self.day.name: schemas.DATE} if self.day else {}
        if self.appended:
            columns[LOAD_ID] = schemas.TEXT
        return schemas.build_schema(**columns)


TRANSACTION_DATE_PARTITION = DatePartition("transaction_date", of="transaction_ts")
_PROCESSED_DATE_PARTITION = DatePartition("processed_date", of="processed_at")
_LIVE_LAYOUT = {
    "day": TRANSACTION_DATE_PARTITION,
    "cluster_by": ("category",),
    "required": ("transaction_id", "transaction_ts", "processed_at"),
}

BRONZE = TableSpec("bronze.transactions", schemas.BRONZE)
BRONZE_REJECTS = TableSpec("bronze.rejected_records", schemas.CSV_REJECTS)
FIRST_SENDS = TableSpec(
    "bronze.first_sends",
    schemas.ENVELOPE,
    DatePartition("publish_date", of="publish_time"),
    appended=True,
    row_group_bytes=2 * 2**20,
)

SILVER = TableSpec(
    "silver.transactions", schemas.SILVER, TRANSACTION_DATE_PARTITION, ("category",)
)
LIVE = TableSpec(
    "silver.transactions_stream",
    schemas.LIVE,
    appended=True,
    clock="processed_at",
    **_LIVE_LAYOUT
)
ERRORS = TableSpec(
    "silver.transactions_stream_errors",
    schemas.ERRORS,
    _PROCESSED_DATE_PARTITION,
    appended=True,
    clock="processed_at",
)
FIRST_ARRIVALS = TableSpec(
    "silver.first_arrivals", schemas.LIVE, indexed=True, **_LIVE_LAYOUT
)
LABELS = TableSpec(
    "silver.labels", schemas.LABELS, DatePartition("labelled_date", of="labelled_at")
)

ML_INPUT = TableSpec("gold.ml_input", schemas.ML_INPUT, TRANSACTION_DATE_PARTITION)
FRAUD_ANALYTICS = TableSpec("gold.fraud_analytics", schemas.FRAUD_ANALYTICS)
DAILY_FRAUD_TOTALS = TableSpec("gold.daily_fraud_totals", schemas.DAILY_FRAUD_TOTALS)
GATE_CHECKS = TableSpec("gold.gate_checks", schemas.GATE_CHECKS, appended=True)
VOCABULARY = TableSpec("gold.category_vocabulary", schemas.VOCABULARY)
HOLDOUT_SCORES = TableSpec("gold.holdout_scores", schemas.HOLDOUT_SCORES)
REPLIES = TableSpec("gold.score_replies", schemas.REPLIES, appended=True)
SCORED_LIVE = TableSpec(
    "gold.scored_stream", schemas.SCORED_LIVE, appended=True, **_LIVE_LAYOUT
)
EVENT_COUNTS = TableSpec("gold.stream_counters", schemas.EVENT_COUNTS)
BATCH_COUNTS = TableSpec(
    "gold.batch_counts", schemas.BATCH_COUNTS, _PROCESSED_DATE_PARTITION, appended=True
)
THROUGHPUT_WINDOWS = TableSpec(
    "gold.stream_throughput",
    schemas.THROUGHPUT_WINDOWS,
    DatePartition("window_date", of="minute_start"),
)
LATENCY_WINDOWS = TableSpec(
    "gold.stream_latency",
    schemas.LATENCY_WINDOWS,
    DatePartition("window_date", of="window_start"),
)

UNIFIED_VIEW = "gold.vw_transactions_unified"
