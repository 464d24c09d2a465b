"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import functools
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.folders import Folder

MAX_CONCURRENT_WRITES = 8

Result = TypeVar("Result")

_scoped_scratch_folder: ContextVar[Folder | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a folder in the SQL warehouse."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )


@functools.cache
def _get_application_folder(context: SparkContext, shared: str) -> str:
    return Folder(context, shared).new_temporary_subfolder("wardlens-")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, valid for the lifetime of the application."""
    return f"{_get_application_folder(spark.sparkContext, get_shared_folder(spark))}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created inside the block."""
    context = spark.sparkContext
    folder = Folder(context, _get_application_folder(context, get_shared_folder(spark)))
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.discard_reserved()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, a Parquet
    table supports column pruning and gives the planner accurate size statistics, which determine
    whether it can be broadcast. Pass ``reader`` to read the table in a different session.
    """
    spark = reader or rows.sparkSession
    path = _new_table_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``keys`` so joins on them do not shuffle this table.

    Bucketing metadata can only be stored in the catalog, so the table is briefly registered there.
    """
    spark = rows.sparkSession
    table_name = f"wardlens_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(table_name, "parquet", path=_new_table_path(spark))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _new_table_path(spark: SparkSession) -> str:
    folder = _scoped_scratch_folder.get()
    return f"{folder.uri}/{folder.reserve('')}" if folder else new_scratch_path(spark)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark)
    with short_lived_tables(spark):
        result_df = build_fn()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def once(build_fn: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls ``build_fn`` on first use and caches the result."""
    lock = threading.Lock()
    cached_fn = functools.cache(build_fn)

    def get_result() -> Result:
        with lock:
            return cached_fn()

    return get_result


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    writes = [functools.partial(materialize, df) for df in dfs]
    return run_concurrently(dfs[0].sparkSession, writes)
