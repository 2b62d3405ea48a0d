"""CSV landing zone: history under `raw/train/` and the out-of-time holdout under `holdout/`.

A source file is either a plain `.csv` file or, if it was unpacked from a table of records, a
directory of chunks. An optional `manifest/` directory of JSON Lines (`file_path`, `declared_rows`)
contains the producer's record counts.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from cardsift import schemas
from cardsift.session import prepare, setting
from cardsift.sources import csv_pieces, csv_records
from cardsift.sources.csv_pieces import (
    CHUNK_FILE_GLOB,
    CHUNK_PATH_PATTERN,
    RECORDS_PER_CHUNK,
)
from cardsift.sources.files import Location
from cardsift.sources.scratch import create_scratch_folder

HISTORY_PREFIX = "raw/train/"
HOLDOUT_PREFIX = "holdout/"

_MANIFEST_SCHEMA = schemas.select_fields(
    schemas.CSV_RECORDS, "file_path", "declared_rows"
)


class Landing:
    """Reads and writes the source files under a landing directory.

    If no field contains a line break, pass `quoted_line_breaks=False`. Each line is then one
    record, so an unclosed quote invalidates only that line.
    """

    def __init__(
        self, spark: SparkSession, path: object, quoted_line_breaks: bool = True
    ):
        self.spark = prepare(spark)
        self.folder = Location(spark, path)
        self.quoted_line_breaks = quoted_line_breaks

    def unpack(
        self, records_df: DataFrame, records_per_piece: int = RECORDS_PER_CHUNK
    ) -> None:
        """Write CSV records as chunked files, and their declared row counts as the manifest."""
        for prefix in (HISTORY_PREFIX, HOLDOUT_PREFIX):
            prefix_df = records_df.filter(col("file_path").startswith(prefix))
            csv_pieces.write_records(
                prefix_df, f"{self.folder}/{prefix}", records_per_piece
            )
        manifest_df = records_df.filter("record_no = 0").select(*_MANIFEST_SCHEMA.names)
        manifest_df.write.json(f"{self.folder}/manifest")

    def files(self) -> DataFrame:
        """List `file_path`, `bytes` and `modified_at` under both prefixes without opening files."""
        listing_df = (
            self._reader("*")
            .format("binaryFile")
            .load(self._existing(HISTORY_PREFIX, HOLDOUT_PREFIX))
        )
        file_path = self._file_path(col("_metadata.file_path"))
        return listing_df.groupBy(file_path.alias("file_path")).agg(
            F.sum("length").alias("bytes"),
            F.max("modificationTime").alias("modified_at"),
        )

    def declared_rows(self) -> DataFrame | None:
        """Return the producer's record count per file, or None if there is no manifest."""
        manifest = self.folder / "manifest"
        return (
            self.spark.read.schema(_MANIFEST_SCHEMA).json(str(manifest))
            if manifest.exists()
            else None
        )

    def records(
        self, prefix: str = HISTORY_PREFIX, folder: Location | None = None
    ) -> DataFrame:
        """Read all data records under `prefix`, materialized in `folder` or a scratch directory.

        The result has the 23 source columns, `source_file`, and a `place` that sorts in file order.
        A record without exactly 23 correctly quoted fields has a `reason` and its `record_text`
        instead; if its quoting is malformed, that text is only the first of its `lines`.
        """
        raw_df = self._reader(f"{{*.csv,{CHUNK_FILE_GLOB}}}").text(
            self._existing(prefix), lineSep="\n"
        )
        lines_df = raw_df.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
        path = col("path")
        is_plain_csv = path.endswith(".csv")
        chunk_number = when(is_plain_csv, 0).otherwise(
            regexp_extract(path, CHUNK_PATH_PATTERN, 2).try_cast("long")
        )
        source_exprs = {
            "source_file": when(chunk_number.isNotNull(), self._file_path(path)),
            "piece": chunk_number,
        }
        allow_multiline = lit(self.quoted_line_breaks) & (
            is_plain_csv | ~path.contains("/piece=-")
        )
        folder = folder or create_scratch_folder(self.spark, "csv")
        # Both passes must use the same input splits, even if the executor count changes in between.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with setting(self.spark, "spark.sql.files.minPartitionNum", parallelism):
            return csv_records.assemble_records(
                lines_df, source_exprs, allow_multiline, folder
            )

    def _reader(self, file_pattern: str) -> DataFrameReader:
        return self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=file_pattern
        )

    def _existing(self, *prefixes: str) -> list[str]:
        """Return the prefix paths that exist, raising if the landing directory is missing.

        Missing prefixes are reported by the layout check.
        """
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no landing folder {self.folder}")
        return [
            f"{self.folder}/{prefix}"
            for prefix in prefixes
            if (self.folder / prefix).exists()
        ]

    def _file_path(self, uri: Column) -> Column:
        """Map the URI of a file or chunk to the relative path of its source file."""
        path = _percent_decode(uri)
        root_pattern = re.escape(self.folder.uri_path.rstrip("/"))
        relative_path = regexp_replace(path, rf"\A[^/]*(?://[^/]*)?{root_pattern}/", "")
        chunk_source = regexp_extract(path, CHUNK_PATH_PATTERN, 1)
        return when(chunk_source != "", _percent_decode(chunk_source)).otherwise(
            relative_path
        )


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes. In a path, unlike in a query string, '+' is a literal character."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
