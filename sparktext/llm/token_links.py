"""Alignment of two tokenizers over a corpus, scored through inverted bitmaps.

Both tokenizers encode every text. Where tokens of both end at the same byte,
the text is cut into groups, and the two tokens that end there are linked.
For each pair of linked ids the index keeps compressed bitmaps of the
documents that link it. A pair can be linked several times in a document, so
there is one bitmap for each binary digit of that number (its planes): their
union holds the pair's documents, and their populations, each times its power
of two, add up to its links. The counts return to the documents through the
same postings, so no text is encoded twice.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.llm.stored import stored
from sparktext.llm.tokens import default_tokenizer, encoder, share_tokenizer
from sparktext.llm.workers import prepare_workers
from sparktext.sources.tables import table_path

CHUNK = 1 << 16  # consecutive document numbers that share a bitmap
DENSE = CHUNK // 16  # documents from which a plain bitmap is smaller than their list
WORDS = 1 << 17  # words that a worker remembers
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
HELD = 1 << 21  # links that a task gathers before it writes their bitmaps
_DOCS = {"number": pa.int64(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
         "groups_sha256": pa.string()}
_POSTINGS = {"a": pa.int32(), "b": pa.int32(), "chunk": pa.int64(), "digit": pa.int32(), "docs": pa.binary(), "links": pa.int64(), "documents": pa.int64()}
_SQL = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary"}


class Aligner:
    """Encodes a text with a byte-level vocabulary (A) and a piece vocabulary with byte fallback (B)."""

    def __init__(self, vocabulary: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._a, self._b = encoder(vocabulary), SentencePieceProcessor(model_proto=model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._widths = np.array([len(x) for x in self._bytes])
        # What follows an id: more of its side, the other side of the group, or the next group.
        self._known: dict[str, tuple[int, int, bytes, str] | None] = {}
        self._written = [f"{i}{sign}" for i in range(max(len(pieces), len(self._a.widths))) for sign in ",|;"]

    def align(self, text: str | None) -> tuple[int, int, np.ndarray, str] | None:
        """Tokens of A and B, linked ids (A in the upper 32 bits), and the groups as text; nothing if the bytes differ.

        No token of either side crosses a single space between two words, so
        a word that occurred before is not encoded again.
        """
        if not text:
            return None
        words = _BETWEEN_WORDS.split(text)
        new = list(set(words).difference(self._known))
        if new:
            if len(self._known) > WORDS:
                self._known.clear()
                new = list(set(words))
            self._learn([w for w in new if w == w.strip()])
            for word in new:
                if word not in self._known:  # white space at the edge of the text would join that of a neighbour
                    self._learn([word])
        found = list(map(self._known.__getitem__, words))
        if None in found:
            return None
        n_a, n_b, links, groups = zip(*found)
        return sum(n_a), sum(n_b), np.frombuffer(b"".join(links), np.int64), ";".join(groups)

    def _learn(self, words: list[str]) -> None:
        """Remember what each word adds to the result; all are encoded as one text, if that has the same bytes."""
        if not words:
            return
        found = self._encoded(" ".join(words))
        if found is None:
            if len(words) == 1:
                self._known[words[0]] = None
            else:
                self._learn(words[:len(words) // 2])
                self._learn(words[len(words) // 2:])
            return
        a, b, last_a, last_b, ends = found
        links, groups = (a[last_a] << 32 | b[last_b]).tobytes(), self._groups(a, b, last_a, last_b).split(";")
        stops = np.searchsorted(ends, np.cumsum([len(w.encode("utf-8", "surrogatepass")) + 1 for w in words]))  # the group at each word's end
        n_a, n_b = (np.diff(last[stops], prepend=-1).tolist() for last in (last_a, last_b))
        at = 0
        for word, stop, x, y in zip(words, (stops + 1).tolist(), n_a, n_b):
            self._known[word] = x, y, links[8 * at:8 * stop], ";".join(groups[at:stop])
            at = stop

    def _encoded(self, text: str) -> tuple[np.ndarray, ...] | None:
        """Ids of A and B, which of them end a group, and the bytes at which the groups end."""
        data = (" " + text).encode("utf-8", "surrogatepass")
        a, b = self._a.encode_plain(" " + text).astype(np.int64), np.array(self._b.encode(text), np.int64)
        ends_a, ends_b = np.cumsum(self._a.widths[a]), np.cumsum(self._widths[b])
        if not len(b) or ends_a[-1] != len(data) or ends_b[-1] != len(data) or b"".join(map(self._bytes.__getitem__, b.tolist())) != data:
            return None
        at = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[at] == ends_a)
        return a, b, last_a, at[last_a], ends_a[last_a]

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of A and B in each group."""
        order = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = (np.searchsorted(last, np.arange(len(x))) for last, x in ((last_a, a), (last_b, b)))
        before = np.concatenate(([0], last_b + 1))  # ids of B in earlier groups
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[last_a], sign_b[last_b] = 1, 2
        order[np.arange(len(a)) + before[group_a]] = 3 * a + sign_a
        order[np.arange(len(b)) + last_a[group_b] + 1] = 3 * b + sign_b
        return "".join(map(self._written.__getitem__, order.tolist()))[:-1]


@functools.lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def packed(docs: np.ndarray) -> bytes:
    """Sorted places in a chunk as a list of 16-bit numbers, or as a bitmap where that is smaller."""
    if len(docs) <= DENSE:
        return docs.astype("<u2").tobytes()
    bits = np.zeros(CHUNK, bool)
    bits[docs] = True
    return np.packbits(bits).tobytes()


def unpacked(held: bytes, population: int) -> np.ndarray:
    """The places in a chunk that :func:`packed` has written."""
    return np.frombuffer(held, "<u2") if population <= DENSE else np.flatnonzero(np.unpackbits(np.frombuffer(held, np.uint8))).astype(np.uint16)


def planes(pairs: np.ndarray, docs: np.ndarray, chunk: int) -> Iterator[tuple]:
    """Postings of the links ``(pair, document)`` of one chunk."""
    both = np.lexsort((docs, pairs))
    pairs, docs = pairs[both], docs[both]
    starts = np.flatnonzero(np.concatenate(([True], (pairs[1:] != pairs[:-1]) | (docs[1:] != docs[:-1]))))
    times = np.diff(np.append(starts, len(pairs)))
    pairs, docs = pairs[starts], docs[starts]
    lowest = times & -times
    for digit in range(int(times.max()).bit_length()):
        own = np.flatnonzero(times >> digit & 1)
        if not len(own):
            continue
        edges = np.flatnonzero(np.concatenate(([True], pairs[own][1:] != pairs[own][:-1], [True])))
        fresh = np.concatenate(([0], np.cumsum(lowest[own] == 1 << digit)))  # a document is new to the union in the plane of its lowest digit
        places = docs[own]
        for s, e, pair in zip(edges[:-1].tolist(), edges[1:].tolist(), pairs[own][edges[:-1]].tolist()):
            yield pair >> 32, pair & 0xFFFFFFFF, chunk, digit, packed(places[s:e]), e - s, int(fresh[e] - fresh[s])


def _batch(rows: list[tuple], kinds: dict) -> pa.RecordBatch:
    """Rows of one of the two kinds, with nulls in the columns of the other."""
    columns = dict(zip(kinds, zip(*rows)))
    return pa.RecordBatch.from_arrays([pa.array(columns[c], k) if c in columns else pa.nulls(len(rows), k) for c, k in (_DOCS | _POSTINGS).items()],
                                      names=list(_DOCS | _POSTINGS))


def _index(vocabulary: Broadcast, model: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, number = _aligner(vocabulary.value, model.value).align, TaskContext.get().partitionId() << 33
        pairs, docs, held = [], [], 0

        def postings() -> Iterator[pa.RecordBatch]:
            rows = []
            for row in planes(np.concatenate(pairs), np.repeat(docs, [len(p) for p in pairs]), (number - 1) // CHUNK):
                rows.append(row)
                if len(rows) == 20_000:
                    yield _batch(rows, _POSTINGS)
                    rows = []
            if rows:
                yield _batch(rows, _POSTINGS)
            pairs.clear()
            docs.clear()

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = align(text.as_py())
                n_a, n_b, links, groups = found or (0, 0, np.empty(0, np.int64), "")
                rows.append((number, doc_id, n_a, n_b, len(links), len(links), sha256(groups.encode()).hexdigest() if found else ""))
                if len(links):
                    pairs.append(links)
                    docs.append(number % CHUNK)
                    held += len(links)
                number += 1
                if pairs and (held >= HELD or number % CHUNK == 0):
                    yield from postings()
                    held = 0
            if rows:
                yield _batch(rows, _DOCS)
        if pairs:
            yield from postings()
    return run


def _returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document the sum of its links' counts, and how many links are the best of their id in B."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("chunk", "docs", "population", "digit", "count", "best")]
        for chunk, held, population, digit, count, best in zip(*columns):
            found = sums.setdefault(chunk, np.zeros((2, CHUNK), np.int64))
            places = unpacked(held, population)  # each document once
            found[0, places] += count << digit
            if best:
                found[1, places] += 1 << digit
    for chunk, (total, best) in sums.items():
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (chunk * CHUNK + places, total[places], best[places])],
                                         names=["number", "count_sum", "n_best"])


def pair_counts(postings: DataFrame) -> DataFrame:
    """Documents and links of each pair of ids: ``(a, b, documents, links)``."""
    return postings.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum(F.expr("shiftleft(links, digit)")).alias("links"))


def token_index(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Encode ``docs(doc_id, text)`` and store the tokens' links: facts per document, and postings per pair of ids."""
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(model or default_tokenizer("piece_bpe_32k.model"), "rb") as f:
        pieces = spark.sparkContext.broadcast(f.read())
    kinds = ", ".join(f"{c} {_SQL[k]}" for c, k in (_DOCS | _POSTINGS).items())
    found = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index(share_tokenizer(spark, vocabulary), pieces), kinds))
    return found.where("docs is null").select(*_DOCS), found.where("docs is not null").select(*_POSTINGS)


def linked_tokens(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies meet in each row of ``docs(doc_id, text)``.

    Returns ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)``. The text is encoded with a space before it. A pair's
    count is its number of links in all rows; ``count_sum`` adds it up over
    the links of the row, and ``n_best`` counts the links whose pair has the
    highest count of all pairs with the same id in B. A text that is null,
    empty, or changed by one of the tokenizers has no tokens: zeros and an
    empty string. Repeated rows and rows without id count like others; other
    columns are ignored; an empty table gives an empty result.
    """
    facts, postings = token_index(docs, vocabulary, model)
    counts = stored(pair_counts(postings))
    highest = counts.groupBy("b").agg(F.max("links").alias("highest"))  # one row per id of B
    scores = counts.join(F.broadcast(highest), "b").select("a", "b", F.col("links").alias("count"), (F.col("links") == F.col("highest")).alias("best"))
    scored = postings.withColumnRenamed("links", "population").join(scores, ["a", "b"])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = (scored.select("chunk", "docs", "population", "digit", "count", "best").repartition(parts, "chunk")
            .mapInArrow(_returned, "number long, count_sum long, n_best long"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return facts.join(sums, "number", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", none("n_best"), none("count_sum"), "groups_sha256")


def linked_tokens_table(spark: SparkSession, folder: str) -> DataFrame:
    """Linked tokens of every row of ``documents``."""
    return linked_tokens(spark.read.parquet(table_path(folder, "documents")))
