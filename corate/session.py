"""Build a SparkSession with defaults tuned for these jobs.

The library works with any session and never changes the SQL config of a session passed to it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs, fixed at session startup. Iterative and streaming jobs run the same plans
# repeatedly, and a larger codegen cache avoids recompiling them.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# In local mode, many short tasks share one heap. They perform best with small memory pages and
# the throughput-oriented parallel GC.
LOCAL_DEFAULTS = {
    "spark.buffer.pageSize": "4m",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
}

# SQL configs that apply unless the cluster or the caller has already set them.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("corate").config(map=STARTUP_DEFAULTS)
    if master is not None:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_DEFAULTS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
