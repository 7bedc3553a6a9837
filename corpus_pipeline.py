"""A training corpus from raw documents, in five stored stages.

Each stage takes the documents that the one before it kept. All but the last
return documents with their own columns; the last returns the packed training
sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktext.llm.contamination import drop_contaminated
from sparktext.llm.exact_duplicates import drop_exact_duplicates
from sparktext.llm.language_id import keep_identified
from sparktext.llm.near_duplicates import drop_near_duplicates
from sparktext.llm.packing import cut_pieces, number_sequences
from sparktext.session import scratch_path
from sparktext.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are text in one of the corpus's languages."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences with their token ids and their places in the documents."""
    return number_sequences(cut_pieces(docs))


STAGES = [
    ("language", identify_language),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("contamination", drop_test_items),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
