"""A narrow index mapping key hashes to the date partitions that may contain each key.

The index is bucketed and sorted by hash, so a merge can find its partitions without scanning the
table or shuffling stored data. Stale entries are harmless and only cost an extra read.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date, xxhash64

from cardsift.sources.lake import Table

# Every write adds a file to each bucket, so the index is rebuilt once this limit is exceeded.
MAX_WRITES = 100
_WRITTEN = ".written-"


class KeyIndex:
    """A key index stored in the table's directory, so replacing the table also drops the index."""

    def __init__(self, table: Table, key: str):
        self._table = table
        self._key = key
        self._folder = table.folder / ".index/keys"

    def entries(self) -> DataFrame:
        """Return `key_hash` and `day` for every stored row, possibly including stale entries."""
        if not 0 < len(self._writes()) <= MAX_WRITES:
            buckets = int(self._table.spark.conf.get("spark.sql.shuffle.partitions"))
            self._write(self._table.read(), buckets, overwrite=True)
        index_name = self._registered(self._writes()[0])
        self._table.spark.catalog.refreshTable(index_name)
        return self._table.spark.table(index_name)

    def add(self, rows: DataFrame) -> None:
        """Index rows before they are written to the table. No-op if the index is not built yet."""
        if bucket_counts := self._writes():
            self._write(rows, bucket_counts[0], overwrite=False)

    def _writes(self) -> list[int]:
        """Return the bucket count of each write since the index was last built."""
        return [
            int(name.split("-")[1])
            for name in self._folder.names()
            if name.startswith(_WRITTEN)
        ]

    def _registered(self, buckets: int) -> str:
        index_name = f"{self._table.name}_keys_{buckets}"
        self._table.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {index_name} (key_hash BIGINT, day DATE) USING parquet"
            f" CLUSTERED BY (key_hash) SORTED BY (key_hash) INTO {buckets} BUCKETS"
            " LOCATION :folder",
            {"folder": str(self._folder.make_folder())},
        )
        return index_name

    def _write(self, rows: DataFrame, buckets: int, overwrite: bool) -> None:
        entries_df = rows.select(xxhash64(self._key), to_date(self._table.spec.day.of))
        entries_df = entries_df.toDF("key_hash", "day").repartition(buckets, "key_hash")
        entries_df.write.insertInto(self._registered(buckets), overwrite)
        (self._folder / f"{_WRITTEN}{buckets}-{uuid.uuid4().hex}").create()
