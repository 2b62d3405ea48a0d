"""SparkSession setup and the configuration that the library requires."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and merges repeat the same plans; these two settings allow codegen reuse.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("cardsift").config(map=_STARTUP_CONFIG)
    if master:
        builder = builder.master(master)
    return prepare(builder.config(map=dict(config or {})).getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which all dates and hours use.

    Unless already configured, partition discovery parallelism is set to the number of shuffle
    partitions to avoid one listing task per directory.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, spark.conf.get("spark.sql.shuffle.partitions")
        )
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def enable_timestamp_statistics(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet timestamps as micros; INT96 does not support predicate pushdown."""
    return setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
