"""Collect Spark task metrics for a block of code from a dedicated event log."""

from __future__ import annotations

import json
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory


@dataclass
class Cost:
    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    writers: int = 0
    writer_memory: int = 0
    writer_heap: int = 0


@contextmanager
def measured(spark):
    """Yield a `Cost` that is populated on exit. `writer_memory` is the peak of any one write task.

    `writer_heap` also counts the sort that a writer falls back on when too many files are open.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    cost = Cost()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield cost
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line)
            for line in Path(log_dir, "events").read_bytes().splitlines()
        ]
    for metrics in (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ):
        cost.read_rows += metrics["Input Metrics"]["Records Read"]
        cost.shuffled_rows += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        cost.shuffled_bytes += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        if records_written := metrics["Output Metrics"]["Records Written"]:
            cost.written_rows += records_written
            cost.writers += 1
            cost.writer_memory = max(
                cost.writer_memory, metrics["Peak Execution Memory"]
            )
            cost.writer_heap = max(
                cost.writer_heap, metrics["Peak On Heap Execution Memory"]
            )
