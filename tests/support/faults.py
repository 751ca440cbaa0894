"""Fault injection that approximates executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[list[float]]:
    """Repeatedly drop all shuffle output and cached blocks. Yield a list recording the delay before each loss.

    The delays grow exponentially so that even a long chain of stages eventually completes.
    """
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()
    delays = []

    def inject_faults() -> None:
        while not stop_event.wait(delay := 0.3 * 1.15 ** len(delays)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().removeRdd(rdd_id)
            delays.append(delay)

    thread = threading.Thread(target=inject_faults)
    thread.start()
    try:
        yield delays
    finally:
        stop_event.set()
        thread.join()
