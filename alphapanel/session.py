"""Session helpers: the SQL settings the plans are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans rely on. Per-symbol windows and the panel joins on
# (ts_code, month_end) are all clustered by ts_code; letting a ts_code
# partitioning satisfy joins on (ts_code, month_end) avoids one shuffle per join.
# Feeds with a folder per symbol are listed by a few tasks, not by one per folder.
PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the plan settings to a session and return it."""
    for key, value in PLAN_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app: str = "alphapanel", cores: int = 8, shuffle_partitions: int = 8,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")  # TCP delays each short Python task by some 40 ms
    )
    for key, value in {**PLAN_SETTINGS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
