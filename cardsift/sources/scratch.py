"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from cardsift.sources.files import Location, write_parquet


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`.

    Only a session that runs on one machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="cardsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create an empty folder under the scratch root for the lifetime of the application."""
    return get_scratch_root(spark).new_session_folder(label)


def temporary_folder(spark: SparkSession) -> AbstractContextManager[Location]:
    """Create a scratch folder scoped to a `with` block, such as one micro-batch."""
    return get_scratch_root(spark).new_work_folder("work")


def materialize(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, using a new scratch folder by default.

    Unlike a cache, the copy survives executor loss. Unlike an RDD checkpoint, it supports column
    pruning and row group skipping, and gives the planner accurate size statistics.
    """
    folder = folder or create_scratch_folder(df.sparkSession, "rows")
    return write_parquet(df, f"{folder}/{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, preserving partitioning and row order."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()
