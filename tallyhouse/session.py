"""SparkSession setup tuned for the library's jobs. These settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # A run compiles several hundred distinct stages, far more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default timestamp encoding has no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Broadcast stored tables up to this size, enough for a registry of about a million pools.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Split join partitions skewed by a hot pool or address, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to a session without overriding values set at startup."""
    startup_conf = spark.sparkContext.getConf()
    for name, value in RUNTIME_SETTINGS.items():
        if not startup_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the value from spark-submit is used."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_runtime_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def local_session(
    cores: int | str = "*", memory: str = "8g", partitions: int = 8, attempts: int = 2
) -> SparkSession:
    """Build a local-mode session for development and small ledgers. Failed tasks are retried, as on a cluster."""
    return build_session(
        f"local[{cores},{attempts}]",
        {
            "spark.driver.memory": memory,
            # Short batch jobs do not benefit from a low-pause garbage collector.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.ui.showConsoleProgress": "false",
        },
    )
