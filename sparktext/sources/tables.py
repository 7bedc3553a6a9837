"""Readers and writers for the corpora and word lists, with explicit schemas.

Every reader checks the stored schema against the declared one, so a file
with a changed layout fails loudly at read time and Parquet scans read only the
columns a job selects (column pruning) and skip row groups by the pushed
filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparktext.session import pin_utc

BOOK_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

POST_ARCHIVE = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("person", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

GROUP_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("newsgroup", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

CATALOGUE_RECORDS = T.StructType([
    T.StructField("oid", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
])

NEWS_TERM_COUNTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("count", T.DoubleType()),
])

ARTICLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("heading", T.StringType()),
    T.StructField("published", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

COMPANY_ARTICLES = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("articles", T.ArrayType(ARTICLE)),
])

POST_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("person", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

WORD_SCORES = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("value", T.IntegerType()),
])

SENTIMENT_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("lexicon", T.StringType()),
])

STOP_LIST = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lexicon", T.StringType()),
])

SCHEMAS = {
    "book_lines": BOOK_LINES,
    "post_archive": POST_ARCHIVE,
    "group_messages": GROUP_MESSAGES,
    "catalogue_records": CATALOGUE_RECORDS,
    "news_term_counts": NEWS_TERM_COUNTS,
    "company_articles": COMPANY_ARTICLES,
    "post_exports": POST_EXPORTS,
    "word_scores": WORD_SCORES,
    "sentiment_words": SENTIMENT_WORDS,
    "stop_list": STOP_LIST,
}


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives inside ``folder`` (one Parquet file or folder each)."""
    return os.path.join(folder, f"{name}.parquet")


INPUT_PARTITIONS = "sparktext.inputPartitions"  # deals every table anew to so many partitions; off by default


def check_layout(rows: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """``rows`` with the columns of ``schema``; an error if the stored table lacks one or types it otherwise."""
    stored = {f.name: f.dataType for f in rows.schema.fields}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in schema.fields
             if f.name not in stored or stored[f.name].simpleString() != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"{name} does not have the columns {', '.join(wrong)}; it has {rows.schema.simpleString()}")
    return rows.select(*schema.names)


def read_rows(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files that should hold table ``name``, and check their own schema against it."""
    rows = check_layout(spark.read.parquet(path), SCHEMAS[name], name)
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return rows.repartition(int(partitions)) if partitions else rows


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from ``folder`` with its declared schema."""
    return read_rows(spark, table_path(folder, name), name)


class Tables:
    """Lazy access to the named tables of one folder: ``Tables(spark, d).book_lines``.

    Opening a folder pins the session time zone to UTC, in which the jobs
    define months and parse post times.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        pin_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


OUTPUT_MARKER = "_SPARKTEXT_OUTPUT"  # file left in every folder this library writes


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing the output of an earlier run there.

    A rerun or a restart produces the same folder, never an appended
    duplicate. Only folders that carry this library's output marker are
    replaced; any other existing path is left alone and the write fails, so
    a mistyped output path never deletes someone else's data. With
    ``partition_by`` the folder is split into one sub-folder per value, so
    later readers that filter on those columns prune whole folders.
    """
    spark = df.sparkSession
    fs, jpath = _file_system(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath, OUTPUT_MARKER)
    if fs.exists(jpath) and not fs.exists(marker):
        raise FileExistsError(f"{path} exists and was not written by sparktext; not replacing it")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    fs.create(marker, True).close()
    return path


CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"  # ISO-8601 timestamps in CSV exports


def read_csv_table(spark: SparkSession, path: str, name: str, null_value: str | None = None) -> DataFrame:
    """Read headed CSV exports of a flat table with its declared schema.

    Quoted fields may hold commas, quotes (doubled) and line breaks, so the
    reader parses whole records rather than lines. Timestamps are ISO-8601
    with up to six fraction digits and an optional offset (else the session
    time zone). With ``null_value`` (such as ``\\N``) a field written as
    that marker is null and an empty field is the empty string; without it
    both read as null.
    """
    schema = SCHEMAS[name]
    reader = spark.read
    if null_value is not None:
        reader = reader.option("nullValue", null_value).option("emptyValue", "")
    return (reader.schema(schema)
                 .option("header", True).option("multiLine", True)
                 .option("timestampFormat", CSV_TIMESTAMP)
                 .option("quote", '"').option("escape", '"')
                 .option("mode", "FAILFAST")
                 .csv(path))


def save_model(spark: SparkSession, model, path: str) -> str:
    """Save a Spark ML model at ``path`` with the same rule as :func:`write_table`.

    An earlier model saved here by this library is replaced; any other
    existing path makes the save fail instead of being deleted.
    """
    fs, jpath = _file_system(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath, OUTPUT_MARKER)
    if fs.exists(jpath) and not fs.exists(marker):
        raise FileExistsError(f"{path} exists and was not written by sparktext; not replacing it")
    model.write().overwrite().save(path)
    fs.create(marker, True).close()
    return path
