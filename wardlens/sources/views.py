"""Registers source and published tables as temporary views for ad hoc Spark SQL queries."""

from pyspark.sql import SparkSession

from wardlens.sources.registry import scan_registry
from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.store import Store


def register_source_views(spark: SparkSession, folder: str) -> None:
    """Create a temporary view for each source table, named after the table."""
    for table in SCHEMAS:
        scan_registry(spark, folder, table).createOrReplaceTempView(table)


def register_published_views(spark: SparkSession, folder: str) -> None:
    """Create a temporary view for each table in the latest release, e.g. the warehouse tables.

    The views are pinned to that release, and so mutually consistent, until this is called again.
    """
    snapshot = Store(spark, folder).latest()
    for table in snapshot.tables():
        snapshot.read(table).createOrReplaceTempView(table)
