"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the model will see,
because tokens may cross a boundary. Here each text is encoded once, the
place of every token in the text follows from the tokens' widths, and tokens
are joined to sections by position. A token that crosses a boundary counts
for the section that holds its first byte, or with ``rule="last"`` its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from sparktext.llm.tokens import Encoder, encoder, share_tokenizer
from sparktext.llm.workers import prepare_workers
from sparktext.sources.tables import table_path

_COLUMNS = {"doc_id": pa.int64(), "section": pa.int32(), "start": pa.int64(), "end": pa.int64(),
            "n_tokens": pa.int64(), "n_crossing": pa.int64(), "doc_tokens": pa.int64()}


def _line_spans(data: np.ndarray) -> np.ndarray:
    """Byte spans of the lines; a line holds the break that ends it."""
    ends = np.flatnonzero(data == 10) + 1
    if not len(ends) or ends[-1] < len(data):
        ends = np.append(ends, len(data))
    return np.column_stack((np.concatenate(([0], ends[:-1])), ends))


def _count(encode: Encoder, text: str | None, sections: list | None, rule: str) -> tuple[np.ndarray, ...]:
    """Per section its character span, tokens and crossing tokens; last the tokens of the text."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    chars = np.concatenate((np.flatnonzero((data & 0xC0) != 0x80), [len(data)]))  # byte at which each character starts
    if sections is None:
        spans = _line_spans(data)
        shown = np.searchsorted(chars, spans)
    else:
        shown = np.array([(s["start"] or 0, s["end"] or 0) for s in sections if s is not None], np.int64).reshape(-1, 2)
        spans = chars[np.clip(shown, 0, len(chars) - 1)]
    ends = np.cumsum(encode.widths[encode.encode(text)])
    starts = np.concatenate(([0], ends[:-1]))[:len(ends)]
    place = starts if rule == "first" else ends - 1
    n = np.maximum(np.searchsorted(place, spans[:, 1]) - np.searchsorted(place, spans[:, 0]), 0)
    inner = lambda edge: (np.searchsorted(starts, edge) > np.searchsorted(ends, edge, side="right")).astype(np.int64)
    return shown[:, 0], shown[:, 1], n, inner(spans[:, 0]) + inner(spans[:, 1]), len(ends)


def _attribute(tokenizer: Broadcast, sections: str | None, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value)
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                given = part.column(sections).to_pylist() if sections else [None] * part.num_rows
                if sections:
                    given = [s or [] for s in given]
                found = [_count(encode, t, s, rule) for t, s in zip(part.column("text").to_pylist(), given)]
                sizes = np.array([len(f[0]) for f in found])
                rows = np.repeat(np.arange(at, at + len(found)), sizes)
                column = lambda i: np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64)
                arrays = [ids.take(pa.array(rows)), np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes),
                          column(0), column(1), column(2), column(3), np.repeat([f[4] for f in found], sizes)]
                yield pa.RecordBatch.from_arrays(
                    [a if isinstance(a, pa.Array) else pa.array(a.astype(np.int64)).cast(k) for a, k in zip(arrays, _COLUMNS.values())],
                    names=list(_COLUMNS))
    return run


def section_token_counts(docs: DataFrame, sections: str | None = None, tokenizer: str | None = None,
                         rule: str = "first") -> DataFrame:
    """Tokens of each section of each row of ``docs(doc_id, text)``.

    ``sections`` names a column with character spans, ``array<struct<start, end>>``,
    which may leave gaps or overlap; without it the lines of the text are its
    sections. Returns ``(doc_id, section, start, end, n_tokens, n_crossing,
    doc_tokens)``: the section's number and span, the tokens that count for
    it, how many tokens cross its two edges, and the tokens of the whole
    text. Without gaps and overlaps a text's ``n_tokens`` add up to
    ``doc_tokens``. A null or empty text has one empty line. Null spans are
    left out, and spans are cut at the text's end. Repeated rows are counted
    each; other columns are ignored; an empty table gives an empty result.
    """
    if rule not in ("first", "last"):
        raise ValueError("rule must be 'first' or 'last'")
    prepare_workers(docs.sparkSession)
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    columns = ["doc_id", "text"] + ([sections] if sections else [])
    return docs.select(*columns).mapInArrow(
        _attribute(shared, sections, rule),
        "doc_id long, section int, start long, end long, n_tokens long, n_crossing long, doc_tokens long")


def line_token_counts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every row of ``documents``."""
    return section_token_counts(spark.read.parquet(table_path(folder, "documents")))
