"""Data lake with bronze, silver and gold databases of external Parquet tables in Spark's catalog."""

import atexit
import json
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    str_to_map,
    to_date,
    unix_micros,
)

from cardsift import schemas
from cardsift.functions.clock import is_in_dates, epoch_micros
from cardsift.session import prepare, setting, enable_timestamp_statistics
from cardsift.sources.files import Location
from cardsift.sources.loads import COMPACTION_PREFIX, LoadLog
from cardsift.sources.scratch import create_scratch_folder
from cardsift.sources.tables import LAYERS, LOAD_ID, TableSpec

_PARTITIONS_PER_STATEMENT = 500
_PARALLEL_RENAMES = 16


class Lake:
    """The medallion layers stored under one root folder.

    `prefix` is prepended to each layer's database name so that several lakes can share a catalog.
    For example, with 'staging_' the transaction history is `staging_silver.transactions`.
    """

    def __init__(self, spark: SparkSession, root: object, prefix: str = ""):
        self.spark = prepare(spark)
        self.root = Location(spark, root)
        self.prefix = prefix

    @classmethod
    def existing(cls, spark: SparkSession, root: object, prefix: str = "") -> "Lake":
        """Open an existing lake or raise, so a mistyped root is not mistaken for an empty lake."""
        lake = cls(spark, root, prefix)
        if not set(LAYERS) & set(lake.root.names()):
            raise FileNotFoundError(f"there is no lake in {lake.root}")
        return lake

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake under the scratch root for the lifetime of the application."""
        root = create_scratch_folder(spark, "scratch")
        lake = cls(spark, root, prefix=f"{root.name}_")

        def drop_databases() -> None:
            if spark.sparkContext._jsc is not None:
                for layer in LAYERS:
                    spark.sql(
                        f"DROP DATABASE IF EXISTS {lake.catalog_name(layer)} CASCADE"
                    )

        atexit.register(drop_databases)
        return lake

    def catalog_name(self, name: str) -> str:
        return self.prefix + name

    def create_layer(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.catalog_name(layer)} LOCATION :folder",
            {"folder": f"{self.root}/{layer}"},
        )

    def folder_of(self, spec: TableSpec) -> Location:
        return self.root / spec.name.replace(".", "/")

    def table(self, spec: TableSpec) -> "Table":
        """Open a table, registering it over any existing files if it is not in the catalog."""
        table = Table(spec, self.catalog_name(spec.name), self.folder_of(spec))
        if not self.spark.catalog.tableExists(table.name):
            self.create_layer(spec.name.split(".")[0])
            table.register()
        elif str(Location(self.spark, table.describe()["location"])) != str(
            table.folder
        ):
            raise ValueError(
                f"{table.name} belongs to another lake; give this one its own prefix"
            )
        return table


class Table:
    """An external Parquet table. Partition columns are added on write and dropped on read."""

    def __init__(self, spec: TableSpec, name: str, folder: Location):
        self.spec = spec
        self.name = name
        self.folder = folder
        self.spark = folder.spark

    @cached_property
    def loads(self) -> LoadLog:
        return LoadLog(self.spec, self.folder)

    def register(self) -> None:
        """Register the table and its visible partitions in the catalog."""
        folder_existed = self.folder.exists()
        partition_cols = ", ".join(self.spec.partitions.names)
        columns_ddl = schemas.build_schema(
            self.spec.schema, self.spec.partitions
        ).toDDL()
        partition_clause = (
            f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet {partition_clause}"
            " LOCATION :folder",
            {"folder": str(self.folder.make_folder())},
        )
        if folder_existed and partition_cols:
            self.spark.catalog.recoverPartitions(self.name)
            if self.loads.hides_any():
                self.drop_hidden()

    def unregister(self) -> None:
        """Drop the table from the catalog but keep its files. Reopening it registers it again."""
        self.spark.sql(f"DROP TABLE {self.name}")

    def describe(self) -> dict:
        """Return the table's catalog metadata."""
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def partitions(self) -> DataFrame:
        """Return the `partition` path and values of each catalog partition, including hidden ones."""
        values = str_to_map("partition", lit("/"), lit("="))
        columns = (
            values[c.name].cast(c.dataType).alias(c.name) for c in self.spec.partitions
        )
        return self.spark.sql(f"SHOW PARTITIONS {self.name}").select(
            "partition", *columns
        )

    def days(self) -> list[date]:
        """Return the visible partition dates in ascending order."""
        days_df = (
            self.partitions().filter(self.loads.visible()).select(self.spec.day.name)
        )
        return sorted(
            day
            for day, in (
                days_df.distinct() if self.spec.appended else days_df
            ).collect()
        )

    def on_days(self, days: Iterable[date]) -> Column:
        """Build a `read` predicate that prunes partitions to the given dates."""
        return is_in_dates(self.spec.day.name, days)

    def during(self, start: Column, end: Column | None = None) -> Column:
        """Build a `read` predicate for an inclusive time range, with date partition pruning."""
        date_col = col(self.spec.day.name)
        ts_col = col(self.spec.day.of)
        predicate = (date_col >= to_date(start)) & (ts_col >= start)
        return (
            predicate
            if end is None
            else predicate & (date_col <= to_date(end)) & (ts_col <= end)
        )

    def recent(self, since: datetime) -> Column:
        """Build a `read` predicate for loads with rows at or after `since`, else the latest load."""
        load_ids = self.loads.reaching(epoch_micros(since))
        return lit(True) if load_ids is None else col(LOAD_ID).isin(load_ids)

    def visible_sql(self) -> str:
        """Return a SQL query for the currently visible rows, including partition columns."""
        return f"SELECT * FROM {self.name} WHERE {self.loads.visible()}"

    def with_partitions(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.sql(self.visible_sql())

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the currently visible rows. `predicate` may reference partition columns."""
        df = self.with_partitions()
        if predicate is not None:
            df = df.filter(predicate)
        return df.selectExpr(*self.spec.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._overwrite(df, "static")

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in `df`."""
        if self.spec.day is None or self.spec.appended:
            raise ValueError(f"{self.name} is not partitioned by date alone")
        self._overwrite(df, "dynamic")

    def rewrite_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Run `replace_days` on a materialized `df`, then truncate any of `days` absent from it."""
        self.replace_days(df)
        written_days = df.select(collect_set(to_date(self.spec.day.of))).first()[0]
        for day in set(days) - set(written_days):
            self.empty_day(day)

    def append(
        self, df: DataFrame, load_id: str, latest_micros: int | None = None
    ) -> None:
        """Append `df` as one load. Idempotent per `load_id`, even after compaction.

        Pass the maximum of the table's `clock` column as `latest_micros` to avoid an extra scan.
        """
        if not self.spec.appended:
            raise ValueError(
                f"{self.name} is not partitioned by load, so it takes no appends"
            )
        if not re.fullmatch(rf"(?!{COMPACTION_PREFIX})\w[\w.-]*", load_id):
            raise ValueError(
                f"a load id is a plain name that is not a fold's: {load_id!r}"
            )
        self.write_load(df, load_id, latest_micros)

    def write_load(
        self, df: DataFrame, load_id: str, latest_micros: int | None = None
    ) -> None:
        """Write a regular or compacted load and mark it complete in the load log."""
        self._overwrite(df.withColumn(LOAD_ID, lit(load_id)), "dynamic")
        if self.spec.clock and latest_micros is None:
            latest_micros = df.agg(unix_micros(F.max(self.spec.clock))).first()[0]
        self.loads.record(load_id, latest_micros)

    def stage_files(self, df: DataFrame, folder: Location) -> None:
        """Write `df` to a new staging folder in the table's layout, ready for `adopt_files`."""
        with self._arranged(df) as prepared_df:
            prepared_df.write.partitionBy(self.spec.day.name).parquet(str(folder))

    def staged_days(self, folder: Location) -> list[date]:
        prefix = f"{self.spec.day.name}="
        names = (name for name in folder.names() if name.startswith(prefix))
        return [date.fromisoformat(name.removeprefix(prefix)) for name in names]

    def adopt_files(self, folder: Location) -> list[date]:
        """Move staged files into the table and return their partition dates.

        Unlike an insert, this can resume after an interruption without duplicating rows.
        """
        prefix = f"{self.spec.day.name}="
        days = self.staged_days(folder)
        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            for name in (f"{prefix}{day}" for day in days):
                staged, target = folder / name, (self.folder / name).make_folder()
                list(
                    pool.map(
                        lambda file: (staged / file).move_to(target / file),
                        staged.names(),
                    )
                )
        if days:
            clauses = " ".join(f"PARTITION ({prefix}'{day}')" for day in days)
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
        return days

    def empty_day(self, day: date) -> None:
        """Truncate one date partition."""
        nulls = ", ".join("NULL" for _ in self.spec.schema)
        self.spark.sql(
            f"{self._insert('static')} PARTITION ({self.spec.day.name} = DATE'{day}')"
            f" SELECT {nulls} WHERE false"
        )

    def expire_before(self, cutoff_date: date) -> list[date]:
        """Permanently expire an append-only table's dates before `cutoff_date` and return them.

        The cutoff is stored in the load log and applied on every read, so neither a catalog repair
        nor a late append restores an expired date. Files are not deleted; see `obsolete_folders`.
        """
        if self.spec.day is None or not self.spec.appended:
            raise ValueError(
                f"{self.name} is not appended to by date, so nothing in it expires"
            )
        expired_days = [day for day in self.days() if day < cutoff_date]
        self.loads.expire_before(cutoff_date)
        self.drop_hidden()
        return expired_days

    def drop_hidden(self) -> list[str]:
        """Drop hidden partitions from the catalog and return their folder paths."""
        hidden_df = (
            self.partitions()
            .filter(f"NOT ({self.loads.visible()})")
            .select("partition")
        )
        paths = [path for path, in hidden_df.collect()]
        for batch in batched(paths, _PARTITIONS_PER_STATEMENT):
            specs = (path.replace("=", " = '").replace("/", "', ") for path in batch)
            clauses = ", ".join(f"PARTITION ({spec}')" for spec in specs)
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")
        return [f"{self.folder}/{path}" for path in paths]

    def obsolete_folders(self) -> list[str]:
        """Return the folders of partitions that have expired or been superseded by compaction.

        They are safe to delete while no compaction is running. This library never deletes them.
        """
        self.spark.catalog.recoverPartitions(self.name)
        return self.drop_hidden()

    def _insert(self, mode: str) -> str:
        options = f"'partitionOverwriteMode' = '{mode}'"
        if self.spec.row_group_bytes:
            options += f", 'parquet.block.size' = '{self.spec.row_group_bytes}'"
        return f"INSERT OVERWRITE TABLE {self.name} WITH ({options})"

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        with self._arranged(df) as prepared_df:
            df.sparkSession.sql(
                f"{self._insert(mode)} SELECT * FROM {{rows}}", rows=prepared_df
            )

    @contextmanager
    def _arranged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield `df` in the table's column order and layout, with the write settings applied."""
        spec, spark = self.spec, df.sparkSession
        if spec.day:
            # Rebalancing writes one file per small date partition and splits large ones across tasks.
            df = (
                df.withColumn(spec.day.name, to_date(spec.day.of))
                .hint("rebalance", spec.day.name)
                .sortWithinPartitions(*spec.partitions.names, *spec.cluster_by)
            )
        # A small input can still span many dates, so limit AQE coalescing to open files in parallel.
        parallel_writes = setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b"
        )
        with parallel_writes, enable_timestamp_statistics(spark):
            yield df.selectExpr(*spec.schema.names, *spec.partitions.names)
