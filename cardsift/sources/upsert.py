"""Upserts into a date-partitioned table that write only the affected partitions."""

import json
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from cardsift.functions.clock import is_in_dates
from cardsift.operators.keys import MAX_BROADCAST_KEYS
from cardsift.sources.files import Location, write_parquet
from cardsift.sources.key_index import KeyIndex
from cardsift.sources.lake import Table
from cardsift.sources.scratch import materialize, temporary_folder

_STAGES = ".merges"
# A staging folder holds the contents of the rewritten partitions, the new files for all other
# partitions and, once both are complete, a manifest listing the rewritten dates.
_REWRITTEN = "rewritten"
_ADDED = "added"
_PENDING = "pending.json"


def upsert(
    table: Table,
    source_df: DataFrame,
    key: str,
    rank_cols: Sequence[str],
    keep: Literal["least", "greatest"],
    before_change: Callable[[set[date]], None] | None = None,
) -> list[date]:
    """Upsert rows with unique keys into a table and return the changed partition dates.

    New keys are inserted, using null-safe key matching. For an existing key, the least or greatest
    row by `rank_cols` is kept, even if that moves the key to another partition. Ties keep the
    existing row, so the upsert is idempotent. Concurrent upserts into a table are not supported.

    Only partitions with a replaced row are rewritten; the others just receive new files. All changes
    are staged before the table is modified, and an interrupted commit is completed by the next
    upsert. `before_change` is called with the affected dates before the table is modified.
    """
    recover_pending_upsert(table)
    with (table.folder / _STAGES).new_work_folder("merge") as staging_dir:
        with temporary_folder(table.spark) as temp_dir:
            upserts_df, append_df, rewritten_days = source_df, source_df, set()
            if table.days():
                upserts_df = _select_rows_to_upsert(
                    table, materialize(source_df, temp_dir), key, rank_cols, keep
                )
                upserts_df = materialize(upserts_df, temp_dir)
                append_df, rewritten_days = _stage_partition_rewrites(
                    table, upserts_df, key, staging_dir
                )
            table.stage_files(append_df, staging_dir / _ADDED)
            if table.spec.indexed:
                KeyIndex(table, key).add(upserts_df)
        if before_change and (
            changed_days := {*rewritten_days, *table.staged_days(staging_dir / _ADDED)}
        ):
            before_change(changed_days)
        (staging_dir / _PENDING).create(
            json.dumps([str(day) for day in rewritten_days])
        )
        return _commit_staged_changes(table, staging_dir)


def recover_pending_upsert(table: Table) -> None:
    """Complete any upsert that was staged but not fully committed."""
    staging_root = table.folder / _STAGES
    for name in staging_root.names():
        if (staging_root / f"{name}/{_PENDING}").exists():
            _commit_staged_changes(table, staging_root / name)


def _select_rows_to_upsert(
    table: Table, source_df: DataFrame, key: str, rank_cols: Sequence[str], keep: str
) -> DataFrame:
    """Return the source rows to insert or update, with the `old_day` of any row they replace."""
    new_rank = struct(*rank_cols)
    old_rank = col("old_rank")
    should_update = new_rank < old_rank if keep == "least" else new_rank > old_rank
    existing_df = _read_candidate_matches(table, source_df, key).select(
        key, new_rank, expr(_partition_date_expr(table))
    )
    existing_df = existing_df.toDF("old_key", "old_rank", "old_day")
    joined_df = source_df.join(existing_df, col(key).eqNullSafe(col("old_key")), "left")
    return joined_df.filter(old_rank.isNull() | should_update).drop(
        "old_key", "old_rank"
    )


def _read_candidate_matches(table: Table, source_df: DataFrame, key: str) -> DataFrame:
    """Read existing rows whose key hash matches a source key, scanning only their partitions."""
    hashes = source_df.select(xxhash64(key).alias("key_hash"))
    if source_df.count() <= MAX_BROADCAST_KEYS:
        hashes = broadcast(hashes)
    existing_df = table.read(
        table.on_days(
            _collect_distinct_dates(lookup_key_hashes(table, key, hashes), "day")
        )
    )
    return existing_df.join(hashes, xxhash64(key) == col("key_hash"), "left_semi")


def lookup_key_hashes(table: Table, key: str, hashes: DataFrame) -> DataFrame:
    """Return the `hashes` that may match an existing key, each with its partition `day`.

    Frequently upserted tables have a key index. Otherwise the key and timestamp columns are scanned.
    """
    if table.spec.indexed:
        entries_df = KeyIndex(table, key).entries()
    else:
        entries_df = (
            table.read()
            .select(xxhash64(key), expr(_partition_date_expr(table)))
            .toDF("key_hash", "day")
        )
    return entries_df.join(hashes, "key_hash", "left_semi")


def _stage_partition_rewrites(
    table: Table, upserts_df: DataFrame, key: str, staging_dir: Location
) -> tuple[DataFrame, set[date]]:
    """Stage partitions with replaced rows. Return the rows left to append and the staged dates."""
    days = _collect_distinct_dates(upserts_df, "old_day")
    in_rewritten_days = is_in_dates(_partition_date_expr(table), days)
    if days:
        replaced_keys = upserts_df.filter("old_day IS NOT NULL").select(
            col(key).alias("old_key")
        )
        existing_df = table.read(table.on_days(days))
        unchanged_df = existing_df.join(
            replaced_keys, col(key).eqNullSafe(col("old_key")), "left_anti"
        )
        incoming_df = upserts_df.filter(in_rewritten_days).select(*unchanged_df.columns)
        write_parquet(unchanged_df.unionByName(incoming_df), staging_dir / _REWRITTEN)
    return upserts_df.filter(~in_rewritten_days), days


def _commit_staged_changes(table: Table, staging_dir: Location) -> list[date]:
    """Apply a fully staged upsert to the table. Every step is idempotent."""
    rewritten_days = {
        date.fromisoformat(day)
        for day in json.loads((staging_dir / _PENDING).read_text())
    }
    if rewritten_days:
        staged_df = table.spark.read.schema(table.spec.schema).parquet(
            f"{staging_dir}/{_REWRITTEN}"
        )
        table.rewrite_days(staged_df, rewritten_days)
    appended_days = table.adopt_files(staging_dir / _ADDED)
    (staging_dir / _PENDING).move_to(staging_dir / "published.json")
    return sorted({*rewritten_days, *appended_days})


def _partition_date_expr(table: Table) -> str:
    return f"to_date({table.spec.day.of})"


def _collect_distinct_dates(rows: DataFrame, day: str) -> set[date]:
    """Collect a date expression's distinct values. Low cardinality makes this safe on the driver."""
    return set(rows.selectExpr(f"collect_set({day})").first()[0])
