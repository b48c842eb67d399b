"""Helpers for measuring input, shuffle and output metrics from Spark's event log."""

import json
import tempfile
from pathlib import Path


def measure_rows_shuffled_or_written(spark, action):
    """Run ``action`` and return its result and the total rows its jobs shuffled or wrote."""
    return _measure_total(
        spark, action, "shuffle.write.recordsWritten", "output.recordsWritten"
    )


def measure_rows_read(spark, action):
    """Run ``action`` and return its result and the total input rows its jobs read."""
    return _measure_total(spark, action, "input.recordsRead")


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and the total shuffle bytes its jobs wrote."""
    return _measure_total(spark, action, "shuffle.write.bytesWritten")


def _measure_total(spark, action, *metric_suffixes):
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", attempt_id, log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.addSparkListener(listener)
        try:
            result = action()
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        lines = (Path(log_dir) / "log").read_text().splitlines()
    stages = (
        json.loads(line) for line in lines if '"SparkListenerStageCompleted"' in line
    )
    metrics = (
        metric for stage in stages for metric in stage["Stage Info"]["Accumulables"]
    )
    total = sum(
        int(metric["Value"])
        for metric in metrics
        if metric["Name"].endswith(metric_suffixes)
    )
    assert total > 0
    return result, total
