"""Publishes multiple Parquet tables atomically.

Jobs follow the write-audit-publish pattern. Every write is staged in a new folder that is not
visible to readers. Once all tables are written and validated, the job commits a small manifest
listing the folders that make up each table. Readers use the latest manifest, so a job that fails
at any point leaves the previous release in place::

    <folder>/<table>/<write id>/...parquet
    <folder>/_releases/0000000001.json

A table can be split into partitions (``slices`` in the API and manifest), for example by month, so
that a release rewrites only the partitions it changes. Row-level deletes are copy-on-write: only
the affected files are rewritten, and the originals are marked as superseded. A folder supports one
writer at a time; a writer fails if another has committed since it started.
"""

import copy
import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.sources.folders import Folder
from wardlens.sources.lookups import get_lookup_write_options
from wardlens.sources.scratch import materialize, new_scratch_path

RELEASES_DIR = "_releases"
PARTITION_COLUMN = "slice"
FILE_COLUMN = "file"
ROW_INDEX_COLUMN = "file_row"
DEFAULT_PARTITION = "all"

# Deletion bitmaps use one bit per row, packed into 64-bit words and pages of at most 1 KB.
ROWS_PER_PAGE = 4096
PAGES_PER_BROADCAST = 25_000

PartitionNames = Collection[str] | None


def get_partition_names(rows: DataFrame, partition_expr: Column) -> list[str]:
    """Collect the distinct values of ``partition_expr``, which must be low-cardinality."""
    return sorted(row[0] for row in rows.select(partition_expr).distinct().collect())


class Snapshot:
    """An immutable view of the tables in one release, unaffected by later releases."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        self.spark = spark
        self._folder = folder
        self._manifest = manifest
        self._tables: dict = manifest["tables"]
        self.notes: dict = manifest["notes"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def slices(self, table: str) -> list[str]:
        """Return the names of the partitions written so far, including empty ones."""
        return sorted(self._tables[table]["slices"]) if table in self else []

    def paths(self, table: str, slices: PartitionNames = None) -> list[str]:
        """Return the data folders of the table, optionally limited to the given partitions."""
        return [
            f"{self._folder.uri}/{path}"
            for partition in self.slices(table)
            if slices is None or partition in slices
            for path in self._tables[table]["slices"][partition]
        ]

    def read(
        self, table: str, slices: PartitionNames = None, located: bool = False
    ) -> DataFrame:
        """Read the table or the given partitions, without listing files in other partitions.

        If ``located`` is true, add the row location columns ``slice``, ``file`` and ``file_row``.
        """
        if table not in self:
            raise LookupError(
                f"no table {table} has been published in {self._folder.uri}"
            )
        return self._load(table, self.paths(table, slices), located)

    def _load(self, table: str, paths: list[str], located: bool = False) -> DataFrame:
        entry = self._tables[table]
        schema = StructType.fromJson(entry["schema"])
        if not paths:
            if located:
                schema = (
                    schema.add(ROW_INDEX_COLUMN, "long")
                    .add(FILE_COLUMN, "string")
                    .add(PARTITION_COLUMN, "string")
                )
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        df = self.spark.read.load(paths, entry.get("format", "parquet"), schema)
        # Filters on this expression run at planning time, so pruned files are never opened.
        file_expr = "substring_index(_metadata.file_path, '/', -2)"
        if superseded := [
            file for files in entry.get("superseded", {}).values() for file in files
        ]:
            df = df.filter(~F.expr(file_expr).isin(superseded))
        if not located:
            return df
        partition_by_folder = {
            quote(path.rpartition("/")[2], safe="="): partition
            for partition, partition_paths in entry["slices"].items()
            for path in partition_paths
        }
        partition_map = F.from_json(
            F.lit(json.dumps(partition_by_folder)), "map<string, string>"
        )
        return df.withColumns(
            {
                ROW_INDEX_COLUMN: F.col("_metadata.row_index"),
                FILE_COLUMN: F.expr(file_expr),
            }
        ).withColumn(
            PARTITION_COLUMN, partition_map[F.substring_index(FILE_COLUMN, "/", 1)]
        )


class Release(Snapshot):
    """An uncommitted release. It reads its own writes, which others see only once it is published.

    Metadata stored in ``notes``, such as job progress, is published atomically with the tables.
    """

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        super().__init__(spark, folder, manifest)
        self.previous = Snapshot(spark, folder, copy.deepcopy(manifest))
        self._carried_over: set[str] = set()

    def create(
        self, table: str, schema: StructType, lookup_key: str | None = None
    ) -> None:
        """Create an empty table if it does not exist.

        If ``lookup_key`` is given, subsequent writes are optimized for point lookups on it.
        """
        entry = self._tables.setdefault(
            table, {"schema": schema.jsonValue(), "slices": {}}
        )
        if lookup_key:
            entry["lookup_key"] = lookup_key

    def withdraw(self, table: str, slices: PartitionNames = None) -> None:
        """Drop the table or partitions from this release. Earlier releases keep their files."""
        if slices is None:
            self._tables.pop(table, None)
        for partition in slices or ():
            self._tables[table]["slices"].pop(partition, None)
            self._tables[table].get("superseded", {}).pop(partition, None)

    def replace(
        self, table: str, rows: DataFrame, slices: PartitionNames = None
    ) -> DataFrame:
        """Overwrite the table or the given partitions, and return the written rows.

        If several partitions are given, the ``slice`` column must hold each row's partition name.
        """
        paths_by_partition = self._write(table, rows, slices)
        lookup_key = self._lookup_key(table)
        if table in self:
            self.withdraw(table, slices)
        self.create(table, rows.drop(PARTITION_COLUMN).schema, lookup_key)
        self._tables[table]["slices"].update(paths_by_partition)
        return self.read(table, paths_by_partition)

    def replace_text(self, table: str, lines_df: DataFrame) -> None:
        """Overwrite the table with one column as plain text, for tools that cannot read Parquet."""
        path = self._folder.reserve(f"{table}/")
        lines_df.write.text(f"{self._folder.uri}/{path}")
        self.withdraw(table)
        self.create(table, lines_df.schema)
        self._tables[table].update(format="text", slices={DEFAULT_PARTITION: [path]})

    def append(
        self, table: str, rows: DataFrame, slices: PartitionNames = None
    ) -> None:
        """Append rows to the table. ``slices`` works as in :meth:`replace`."""
        paths_by_partition = self._write(table, rows, slices)
        self.create(table, rows.drop(PARTITION_COLUMN).schema)
        for partition, paths in paths_by_partition.items():
            self._tables[table]["slices"].setdefault(partition, []).extend(paths)

    def remove(self, table: str, rows: DataFrame) -> list[str]:
        """Delete rows that were read with ``located=True``, and return the affected partitions.

        The remaining rows of the affected files are copied to new files; other files are untouched.
        To avoid shuffling those rows, deletion bitmaps are broadcast in size-limited batches.
        """
        page_index = F.expr(f"{ROW_INDEX_COLUMN} DIV {ROWS_PER_PAGE}")
        word_index = F.expr(f"{ROW_INDEX_COLUMN} DIV 64")
        bit_mask = F.expr(f"shiftleft(1L, int({ROW_INDEX_COLUMN} % 64))")
        bitmaps_df = materialize(
            rows.groupBy(
                PARTITION_COLUMN,
                FILE_COLUMN,
                page_index.alias("_page"),
                word_index.alias("word"),
            )
            .agg(F.bit_or(bit_mask).alias("bits"))
            .groupBy(PARTITION_COLUMN, FILE_COLUMN, "_page")
            .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS _marks"))
        )
        file_page_counts = sorted(
            bitmaps_df.groupBy(PARTITION_COLUMN, FILE_COLUMN).count().collect()
        )
        slices = sorted({partition for partition, _, _ in file_page_counts})
        existing_paths = set(self.paths(table))
        batches, total_pages = defaultdict(dict), 0
        for partition, file, num_pages in file_page_counts:
            batches[total_pages // PAGES_PER_BROADCAST][file] = partition
            total_pages += num_pages
        for batch in batches.values():
            batch_partitions = sorted(set(batch.values()))
            in_batch = F.col(FILE_COLUMN).isin(list(batch))
            retained_df = (
                self.read(table, batch_partitions, located=True)
                .filter(in_batch)
                .withColumn("_page", page_index)
                .join(
                    F.broadcast(bitmaps_df.filter(in_batch).drop(PARTITION_COLUMN)),
                    [FILE_COLUMN, "_page"],
                    "left",
                )
                .filter(
                    F.coalesce(
                        F.try_element_at("_marks", word_index), F.lit(0)
                    ).bitwiseAND(bit_mask)
                    == 0
                )
            )
            self.append(
                table,
                retained_df.drop(FILE_COLUMN, ROW_INDEX_COLUMN, "_page", "_marks"),
                batch_partitions,
            )
        self._carried_over.update(set(self.paths(table)) - existing_paths)
        for partition, file, _ in file_page_counts:
            self._tables[table].setdefault("superseded", {}).setdefault(
                partition, []
            ).append(file)
        return slices

    def added(self, table: str, slices: PartitionNames = None) -> DataFrame | None:
        """Return the rows added by this release, or None if it has written none."""
        paths = [
            path
            for path in self.paths(table, slices)
            if path not in self._kept_paths(table)
        ]
        return self._load(table, paths) if paths else None

    def kept(self, table: str, slices: PartitionNames = None) -> DataFrame | None:
        """Return the rows retained from the previous release, or None if there are none."""
        paths = [
            path
            for path in self.paths(table, slices)
            if path in self._kept_paths(table)
        ]
        return self._load(table, paths) if paths else None

    def changed_slices(self, table: str) -> set[str]:
        """Return the partitions that this release has written to or deleted rows from."""
        entries = self._tables[table], self.previous._tables.get(table, {})
        return {
            partition
            for partition in self.slices(table)
            for section in ("slices", "superseded")
            if entries[0].get(section, {}).get(partition)
            != entries[1].get(section, {}).get(partition)
        }

    def _kept_paths(self, table: str) -> set[str]:
        return self._carried_over.union(self.previous.paths(table))

    def _lookup_key(self, table: str) -> str | None:
        return self._tables.get(table, {}).get("lookup_key")

    def merge(
        self,
        table: str,
        changes_df: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Merge the changes into the affected partitions, and return those partitions' names.

        ``merge_fn`` receives the union of the changes and the existing rows of those partitions,
        and returns the rows to keep. No other partition is read or written.
        """
        slices = get_partition_names(changes_df, partition_expr)
        combined_df = (
            self.read(table, slices).unionByName(changes_df)
            if table in self
            else changes_df
        )
        merged_df = merge_fn(combined_df).withColumn(PARTITION_COLUMN, partition_expr)
        self.replace(table, merged_df.hint("rebalance", PARTITION_COLUMN), slices)
        return slices

    def _write(
        self, table: str, rows: DataFrame, slices: PartitionNames
    ) -> dict[str, list[str]]:
        partitions = [DEFAULT_PARTITION] if slices is None else list(slices)
        if not partitions:
            return {}
        path = self._folder.reserve(f"{table}/")
        options = {}
        if lookup_key := self._lookup_key(table):
            rows = rows.sortWithinPartitions(
                [PARTITION_COLUMN, lookup_key] if len(partitions) > 1 else lookup_key
            )
            options = get_lookup_write_options(lookup_key)
        if len(partitions) == 1:
            rows.drop(PARTITION_COLUMN).write.options(**options).parquet(
                f"{self._folder.uri}/{path}"
            )
            return {partitions[0]: [path]}
        rows.write.options(**options).partitionBy(PARTITION_COLUMN).parquet(
            f"{self._folder.uri}/{path}"
        )
        paths_by_partition = {partition: [] for partition in partitions}
        for entry in self._folder.names(path):
            if entry.startswith(f"{PARTITION_COLUMN}="):
                paths_by_partition[
                    unquote(entry.removeprefix(f"{PARTITION_COLUMN}="))
                ].append(f"{path}/{entry}")
        return paths_by_partition


class Store:
    """A folder of published tables. Defaults to a temporary folder scoped to the application."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self._folder = Folder(spark.sparkContext, folder or new_scratch_path(spark))
        self.uri = self._folder.uri

    def latest(self) -> Snapshot:
        """Return the latest snapshot. Read related tables from one snapshot for consistency."""
        return Snapshot(self.spark, self._folder, self._latest_manifest())

    def read(self, table: str, slices: PartitionNames = None) -> DataFrame:
        """Read a table from the latest release."""
        return self.latest().read(table, slices)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Open a release that commits on exit, or rolls back its writes if the block raises."""
        manifest = self._latest_manifest()
        manifest["number"] += 1
        folder = Folder(self.spark.sparkContext, self.uri)
        try:
            yield Release(self.spark, folder, manifest)
        except Exception:
            folder.discard_reserved()
            raise
        folder.create_text(
            f"{RELEASES_DIR}/{manifest['number']:010d}.json", json.dumps(manifest)
        )

    def publish(
        self, table: str, rows: DataFrame, slices: PartitionNames = None
    ) -> DataFrame:
        """Overwrite one table or its given partitions in a new release; return the written rows."""
        with self.release() as release:
            return release.replace(table, rows, slices)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or abandoned writes, for cleanup by a retention policy.

        They are not deleted here because a reader may still be using an earlier release, and the
        list includes the uncommitted writes of any running job.
        """
        snapshot = self.latest()
        referenced_folders = {
            path.split(f"/{PARTITION_COLUMN}=")[0]
            for table in snapshot.tables()
            for path in snapshot.paths(table)
        }
        existing_folders = {
            f"{self.uri}/{table}/{name}"
            for table in snapshot.tables()
            for name in self._folder.names(table)
        }
        return sorted(existing_folders - referenced_folders)

    def _latest_manifest(self) -> dict:
        manifest_files = [
            name for name in self._folder.names(RELEASES_DIR) if name.endswith(".json")
        ]
        if not manifest_files:
            return {"number": 0, "tables": {}, "notes": {}}
        return json.loads(
            self._folder.read_text(f"{RELEASES_DIR}/{manifest_files[-1]}")
        )
