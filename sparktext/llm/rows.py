"""Keep or drop the rows of a large table by a list of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEW_IDS = 1 << 20  # ids that may be sent to every executor (8 MB); longer lists are joined by a shuffle


def _sized(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is in ``ids(doc_id)``, a stored table."""
    return rows.join(_sized(ids), "doc_id", "left_semi")


def without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is null or not in ``ids(doc_id)``, a stored table."""
    return rows.join(_sized(ids), "doc_id", "left_anti")
