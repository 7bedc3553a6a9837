"""Settings of the Python workers that read whole texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sparktext.session import ship_package

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH = 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on workers and bound what they read at a time.

    Without a limit in bytes a batch holds 10,000 rows, which is a lot of
    memory where texts are long. A limit that the session sets itself stays.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(SMALL_BATCH))
