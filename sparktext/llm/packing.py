"""Training sequences by power-of-two decomposition, without padding.

A document's token ids (with a closing separator) are cut into pieces whose
lengths are powers of two: as many of the full length as fit, then the binary
digits of the rest, largest first. Each piece is a sequence of its own, so no
sequence crosses documents and none needs padding; batches are formed from
sequences of equal length, the bucket a sequence belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.llm.tokens import encoder, share_tokenizer
from sparktext.llm.workers import prepare_workers
from sparktext.session import materialize
from sparktext.sources.tables import table_path, write_table

LENGTH = 1024
SEPARATOR = 0
_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def piece_lengths(tokens: int, length: int = LENGTH) -> list[int]:
    """Full pieces, then the powers of two that the rest is the sum of, largest first."""
    rest = tokens % length
    return [length] * (tokens // length) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def _cut(tokenizer: Broadcast, length: int, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value).encode
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py()), np.uint32(separator)).astype("<u4").tobytes()
                at, total = 0, len(ids) // 4
                for n in piece_lengths(total, length):
                    rows.append((doc_id, at, n, total, ids[4 * at:4 * (at + n)]))
                    at += n
                size += len(ids)
                if size > 1 << 23:
                    yield _rows(rows)
                    rows, size = [], 0
            if rows:
                yield _rows(rows)
    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["doc_id", "start", "length", "doc_tokens", "ids"])


def cut_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, separator: int = SEPARATOR) -> DataFrame:
    """Pieces of every row of ``docs(doc_id, text)``: ``(doc_id, start, length, doc_tokens, ids)``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers, ``start`` the document's ids before it, ``doc_tokens`` all of
    them with the separator. ``length`` must be a power of two. A null or
    empty text is its separator alone. Repeated rows are packed as often as
    they occur, and a row without an id keeps a null id. Other columns are
    ignored; an empty table gives an empty result.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    prepare_workers(docs.sparkSession)
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    return docs.select("doc_id", "text").mapInArrow(_cut(shared, length, separator), _PIECES)


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Store ``pieces`` and give each a ``sequence_id`` of its own and its ``offset`` there, 0.

    The ids follow the stored partitions, so a repeated task gives the same ones.
    """
    return materialize(pieces).withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_sequences(docs: DataFrame, path: str, tokenizer: str | None = None, length: int = LENGTH) -> str:
    """Write the sequences of ``docs`` to ``path``, one sub-folder per length bucket."""
    return write_table(cut_pieces(docs, tokenizer, length), path, partition_by=["length"])


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids instead of the ids."""
    return number_sequences(cut_pieces(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def packed_pieces_table(spark: SparkSession, folder: str) -> DataFrame:
    """Packing of all rows of ``documents``."""
    return packed_pieces(spark.read.parquet(table_path(folder, "documents")))
