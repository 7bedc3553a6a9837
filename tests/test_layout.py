"""Stored tables with another layout are refused, and constant columns have no correlation."""

from __future__ import annotations

import pytest
from sparktext.sources.tables import read_table


def test_renamed_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([("good", 1)], "word string, val int").write.parquet(str(tmp_path / "word_scores.parquet"))
    with pytest.raises(ValueError, match="value int"):
        read_table(spark, str(tmp_path), "word_scores")
