"""Default SparkSession for applications that do not provide one. These settings do not affect query results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings recommended at any scale. See the README for details.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Settings for local mode, where small inputs should still use every core and file listing is fast.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.buffer.pageSize": "4m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local SparkSession with ``cores`` threads."""
    defaults = {
        **RECOMMENDED_SETTINGS,
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
    }
    builder = SparkSession.builder.appName("orderloom").master(f"local[{cores}]")
    return builder.config(map={**defaults, **(overrides or {})}).getOrCreate()
