"""Metadata files stored with a table that track which of its partitions are visible.

This module never deletes data. Expired dates and loads superseded by compaction are hidden by a
predicate on the partition columns, so a catalog repair or replayed write cannot restore them.
"""

import json
import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import date

from cardsift.sources.files import Location
from cardsift.sources.tables import LOAD_ID, TableSpec

COMPACTION_PREFIX = "fold-"
_DAY_MICROS = 86_400_000_000
# Offset that keeps epoch microseconds positive, so that file names sort chronologically.
_ORIGIN = 10**6 * _DAY_MICROS
# Streaming load IDs are <stream ID>_<batch ID>. A stream completes its loads in batch order.
_STREAM_LOAD_ID_PATTERN = "^([0-9a-f]{16})_([0-9]+)$"


@dataclass(frozen=True)
class CompactedLoad:
    """A load that supersedes other loads on its `days`, up to each source's high-water mark."""

    load_id: str
    days: list[str]
    marks: dict[str, int]

    def covers(self) -> str:
        """Return a SQL predicate matching compacted loads and loads up to the high-water marks."""
        stream_id, batch_id = (
            f"nullif(regexp_extract({LOAD_ID}, '{_STREAM_LOAD_ID_PATTERN}', {group}), '')"
            for group in (1, 2)
        )
        map_entries = ", ".join(
            f"'{source}', {mark}L" for source, mark in self.marks.items()
        )
        high_water_mark = (
            f"try_element_at(map({map_entries}), coalesce({stream_id}, {LOAD_ID}))"
        )
        is_covered = (
            f"coalesce(bigint({batch_id}), 0) <= coalesce({high_water_mark}, -1)"
        )
        return f"(startswith({LOAD_ID}, '{COMPACTION_PREFIX}') OR {is_covered})"


def parse_load_id(load_id: str) -> tuple[str, int]:
    """Split a load ID into (source, batch ID). A non-streaming load is its own source, batch 0."""
    match = re.match(_STREAM_LOAD_ID_PATTERN, load_id)
    return (match[1], int(match[2])) if match else (load_id, 0)


class LoadLog:
    """The metadata log of one table. Entries are created atomically and are immutable."""

    def __init__(self, spec: TableSpec, folder: Location):
        self._spec = spec
        self._expired = folder / ".expired_before"
        self._folds = folder / ".folds"
        self._complete = folder / ".loads/complete"
        self._by_time = folder / ".loads/by_time"

    def visible(self) -> str:
        """Return a SQL predicate on the partition columns that selects the visible partitions."""
        if not (self._spec.day and self._spec.appended):
            return "true"
        date_col = self._spec.day.name
        condition = f"NOT startswith({LOAD_ID}, '{COMPACTION_PREFIX}')"
        cases = " ".join(
            f"WHEN string({date_col}) IN ({', '.join(map(repr, compaction.days))})"
            f" THEN {LOAD_ID} = '{compaction.load_id}' OR NOT {compaction.covers()}"
            for compaction in self.folds()
        )
        if cases:
            condition = f"CASE {cases} ELSE {condition} END"
        if cutoffs := _list_log_entries(self._expired):
            condition = f"{date_col} >= DATE'{cutoffs[-1]}' AND {condition}"
        return condition

    def hides_any(self) -> bool:
        return self._expired.exists() or self._folds.exists()

    def expire_before(self, cutoff_date: date) -> None:
        (self._expired / str(cutoff_date)).touch()

    def folds(self) -> list[CompactedLoad]:
        """Return the active compactions, all of which are listed in the latest manifest."""
        manifests = _list_log_entries(self._folds)
        entries = (
            json.loads((self._folds / manifests[-1]).read_text()) if manifests else []
        )
        return [CompactedLoad(**entry) for entry in entries]

    def plan_fold(self, days: Iterable[date], load_ids: Iterable[str]) -> CompactedLoad:
        """Plan the next compaction of `days`, covering only loads known to be complete."""
        days, marks = sorted(map(str, days)), {}
        latest_batches = dict(sorted(parse_load_id(load_id) for load_id in load_ids))
        for source, batch_id in latest_batches.items():
            is_stream = re.match(_STREAM_LOAD_ID_PATTERN, f"{source}_0")
            is_complete = (
                self._complete / (f"{source}_{batch_id}" if is_stream else source)
            ).exists()
            if not source.startswith(COMPACTION_PREFIX):
                marks[source] = batch_id if is_complete else batch_id - 1
        for compaction in self.folds():
            if set(compaction.days) & set(days):
                marks |= {
                    source: max(n, marks.get(source, n))
                    for source, n in compaction.marks.items()
                }
        version = len(_list_log_entries(self._folds.make_folder())) + 1
        return CompactedLoad(f"{COMPACTION_PREFIX}{version:06d}", days, marks)

    def commit(self, compaction: CompactedLoad) -> None:
        """Atomically make a written compaction visible and hide the loads it supersedes."""
        previous = [
            replace(load, days=sorted({*load.days} - {*compaction.days}))
            for load in self.folds()
        ]
        entries = [asdict(load) for load in (*previous, compaction) if load.days]
        (self._folds / compaction.load_id).create(json.dumps(entries))

    def record(self, load_id: str, latest_micros: int | None) -> None:
        """Mark a load complete and record the maximum value of its `clock` column."""
        if latest_micros is not None:
            timestamp = latest_micros + _ORIGIN
            (
                self._by_time
                / f"{timestamp // _DAY_MICROS:09d}/{timestamp:020d}@{load_id}"
            ).touch()
        (self._complete / load_id).touch()

    def reaching(self, since_micros: int) -> list[str] | None:
        """Return the IDs of loads with rows at or after `since_micros`.

        The latest load is always included. Return None if no load timestamps are recorded.
        """
        cutoff, load_ids = since_micros + _ORIGIN, []
        for day in reversed(_list_log_entries(self._by_time)):
            if load_ids and int(day) < cutoff // _DAY_MICROS:
                break
            for entry in reversed(_list_log_entries(self._by_time / day)):
                timestamp, load_id = entry.split("@")
                # Include ties: a compaction shares its latest load's timestamp, and only one is visible.
                cutoff = cutoff if load_ids else min(cutoff, int(timestamp))
                if int(timestamp) >= cutoff:
                    load_ids.append(load_id)
        return load_ids or None


def _list_log_entries(folder: Location) -> list[str]:
    return [name for name in folder.names() if not name.startswith(".")]
