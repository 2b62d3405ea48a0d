"""A feed is a directory of Parquet batches that can be read as a streaming source."""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsift.schemas import ENVELOPE
from cardsift.session import prepare
from cardsift.sources.files import Location, write_parquet

# Approximate input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30


class Feed:
    """An append-only, single-producer feed. Each batch is published atomically."""

    def __init__(
        self, spark: SparkSession, path: object, schema: StructType = ENVELOPE
    ):
        self.spark = prepare(spark)
        self.folder = Location(spark, path).make_folder()
        self.schema = schema

    def deliver(self, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Write rows to a staging directory, then publish them with a single rename.

        File streams process files by modification time. With `order_by`, the files are
        range-partitioned and timestamped so that this order holds across micro-batches.
        """
        start_ms = time.time_ns() // 1_000_000
        batch_name = f"{start_ms}-{uuid.uuid4().hex}"
        staging_dir = self.folder / f"_draft-{batch_name}"
        df = df.select(*self.schema.names)
        write_parquet(df.repartitionByRange(*order_by) if order_by else df, staging_dir)
        if order_by:
            for index, file_name in enumerate(staging_dir.names()):
                (staging_dir / file_name).set_modified(start_ms + index)
        staging_dir.move_to(self.folder / f"delivery-{batch_name}")

    def read(self) -> DataFrame:
        """Read all rows published so far."""
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(str(self.folder), recursiveFileLookup=True)

    def stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream the feed with a soft limit of `max_batch_bytes` per micro-batch."""
        reader = self.spark.readStream.schema(self.schema)
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(str(self.folder), recursiveFileLookup=True)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records, read with `includeHeaders`, to the streaming jobs' message envelope.

    The current timestamp is fixed per micro-batch, so a replayed batch keeps its `received_at`.
    """
    attribute_exprs = ", ".join(
        f"string(get(filter(headers, header -> header.key = '{name}'), 0).value) AS {name}"
        for name in ENVELOPE["attributes"].dataType.names
    )
    return kafka_df.selectExpr(
        "concat_ws('-', topic, partition, lpad(offset, 19, '0')) AS message_id",
        "coalesce(value, binary('')) AS data",
        f"struct({attribute_exprs}) AS attributes",
        "timestamp AS publish_time",
        "current_timestamp() AS received_at",
    )
