"""Merge-on-read keyed tables. Upserts are appended, so write cost scales with the change size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardlens.sources.lookups import Keys
from wardlens.sources.store import Release, Snapshot

# Compact a table once it exceeds this many folders, or twice its row count at the last compaction.
MAX_FOLDERS = 64


@dataclass(frozen=True)
class KeyedTable:
    """A stored table whose rows with the same ``key`` are merged by ``combine`` on read.

    ``combine`` must support partial aggregation, like a maximum or a sum: combining a subset of
    the rows first must not change the result.
    """

    name: str
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]

    def read(self, snapshot: Snapshot, among: DataFrame | None = None) -> DataFrame:
        """Return one row per key, optionally filtered to the first key column's values in ``among``.

        For a small set of values, only the row groups that contain them are read.
        """
        df = snapshot.read(self.name)
        if among is not None:
            df = Keys(among.select(self.key[0])).pick(df, self.key[0])
        return self.combine(df)

    def add(self, release: Release, changes: DataFrame) -> None:
        """Append ``changes``, which must have one row per key, and compact the table if needed."""
        release.create(self.name, changes.schema, lookup_key=self.key[0])
        release.append(self.name, changes)
        note_key = f"compacted rows {self.name}"
        folder_count = len(release.paths(self.name))
        row_count = release.read(self.name).count()
        if folder_count == 1:
            release.notes[note_key] = row_count
        elif folder_count > MAX_FOLDERS or row_count > 2 * release.notes.get(
            note_key, 0
        ):
            release.notes[note_key] = release.replace(
                self.name, self.read(release)
            ).count()
