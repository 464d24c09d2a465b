"""SparkSession factory with default settings tuned for these jobs.

The jobs run on any session. They use broadcast hints only for tables whose size is bounded or has
been counted. For other joins, Spark broadcasts a side below ``spark.sql.autoBroadcastJoinThreshold``
and otherwise shuffles and splits skewed partitions, so keep adaptive query execution (AQE) enabled.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of facilities, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job has more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE sends the full plan description to its listeners after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    # The jobs add no custom classes, so tasks do not need a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("wardlens").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
