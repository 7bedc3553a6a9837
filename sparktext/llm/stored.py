"""Intermediate tables written to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparktext.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read from there.

    Like a checkpoint it cuts the lineage and survives lost executors, but the
    columns are compressed, and later steps read only those they use.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
