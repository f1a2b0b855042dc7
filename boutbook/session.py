"""SparkSession builder with the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Pages can be hundreds of kilobytes, so the default 4,096-row batch can exhaust task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Iterative jobs reuse compiled stages, which the default 100-entry cache evicts too quickly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes at runtime, and the extra class lookups slow down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every Column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "boutbook", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and resource settings are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()
