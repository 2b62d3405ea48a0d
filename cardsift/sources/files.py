"""File and directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardsift.session import enable_timestamp_statistics


class Location:
    """A fully qualified file or directory. `str()` returns the path for Spark readers and writers."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri_path(self) -> str:
        """The path without scheme and host."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def make_folder(self) -> "Location":
        """Create this directory if it does not exist."""
        self._fs.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of every file under this directory, keyed by relative path."""
        sizes = {}
        pending_dirs = [("", self._path)] if self.exists() else []
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            for entry in self._fs.listStatus(directory):
                relative_path = prefix + entry.getPath().getName()
                if entry.isDirectory():
                    pending_dirs.append((f"{relative_path}/", entry.getPath()))
                else:
                    sizes[relative_path] = entry.getLen()
        return sizes

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Atomically create a new small file."""
        temp_file = (
            Location(self.spark, self._path.getParent().toString())
            / f".{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def touch(self) -> None:
        """Create an empty file if this path does not exist."""
        if not self.exists():
            self._fs.create(self._path, False).close()

    def set_modified(self, millis: int) -> None:
        self._fs.setTimes(self._path, millis, -1)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def new_session_folder(self, prefix: str) -> "Location":
        """Create a unique subdirectory that is deleted when the application exits."""
        session_dir = self._new_folder(prefix)
        self._fs.deleteOnExit(session_dir._path)
        return session_dir

    @contextmanager
    def new_work_folder(self, prefix: str) -> Iterator["Location"]:
        """Yield a unique subdirectory that is deleted on success and kept if the block raises."""
        work_dir = self._new_folder(prefix)
        yield work_dir
        self._fs.delete(work_dir._path, True)

    def _new_folder(self, prefix: str) -> "Location":
        return (self / f"{prefix}_{uuid.uuid4().hex}").make_folder()


def write_parquet(df: DataFrame, path: object) -> DataFrame:
    """Write `df` as Parquet to a directory that must not already exist, and read it back."""
    spark = df.sparkSession
    with enable_timestamp_statistics(spark):
        df.write.parquet(str(path))
    return spark.read.schema(df.schema).parquet(str(path))
