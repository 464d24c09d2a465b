"""Readers for the source tables, each stored as a ``<folder>/<table>.parquet`` file or directory."""

import functools
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources.schemas import SCHEMAS

# Every micro-batch rewrites the partitions it touches, so process a backlog in large batches.
FILES_PER_BATCH = 50_000

# By default, Spark ignores new files that are over a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"


def scan_registry(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def list_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Return the path, size and modification time of each file currently in a source table.

    Spark lists the files without opening them, in parallel when there are many directories.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    return reader.load(f"{folder}/{table}.parquet").selectExpr(*metadata_cols)


def fingerprint_files(listings: Mapping[str, DataFrame]) -> dict[str, str]:
    """Fingerprint each :func:`list_files` result to detect added, removed or modified files."""
    digest_dfs = (
        files_df.selectExpr(
            f"'{table}' AS table", "CAST(xxhash64(*) AS decimal(20, 0)) AS digest"
        )
        for table, files_df in listings.items()
    )
    grouped_digests = functools.reduce(
        lambda acc, df: acc.union(df), digest_dfs
    ).groupBy("table")
    fingerprints = grouped_digests.agg(
        F.expr("concat_ws(':', count(*), sum(digest))")
    ).collect()
    return dict.fromkeys(listings, "no files") | dict(fingerprints)


def stream_registry(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    # Use a glob because it can match a single file, whereas a plain path must be a directory.
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder))
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(f"{escaped_folder}/{{{table}.parquet}}")
    )
