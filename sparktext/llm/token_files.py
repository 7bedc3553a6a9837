"""Token ids of a corpus in Arrow files with random access to equal-length sequences.

The ids of all documents, each with a closing id, follow one another in the
order of the documents' ids and are cut into sequences of one length. A file
is an Arrow IPC file whose batches have these columns:

* ``ids``: fixed-size list of token ids, unsigned numbers of 16 bits if the
  vocabulary allows it, else of 32;
* ``mask``: fixed-size list of bytes that hold one bit for each token, first
  token in the highest bit; only the padding after the last token is 0;
* ``ended`` and ``last``: ids of the documents that end in the sequence, and
  where their last tokens are.

All batches of a file but the last have the same number of sequences, so
sequence i is found without a search, and since fixed-size lists are plain
buffers, a memory-mapped file gives it without a copy.
"""

from __future__ import annotations

import functools
import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktext.llm.stored import stored
from sparktext.llm.tokens import default_tokenizer, printable_bytes, share_tokenizer
from sparktext.llm.workers import prepare_workers
from sparktext.session import scratch_path
from sparktext.sources.tables import table_path

LENGTH = 2048
END = 1
SEQUENCES = 128  # in a batch
WORDS = 1 << 19  # pieces of text whose ids a worker remembers
_FILES = "file string, number long, documents long, tokens long"


# How the vocabulary's own rules cut lower-cased text into words, and the same for the letters and numbers of Latin script.
CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS, _NUMBERS, _SPACES = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u017f", "0-9\xb2\xb3\xb9\xbc-\xbe", r" \t-\r\x85\xa0"
_END = "\x01"  # of a word
_MARKED = rf"\g<0>{_END}"
_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+")


class _Pieces(dict):
    """Ids of the pieces of text between spaces, each encoded when it is first met."""

    def __init__(self, vocabulary: dict[str, int], end: str):
        import tiktoken

        super().__init__()
        byte = printable_bytes()
        ranks = {bytes(byte[c] for c in token.removesuffix(end)) + _END.encode() * token.endswith(end): i for token, i in vocabulary.items()}
        self._encode = tiktoken.Encoding("words", pat_str=f"[^{_END}{_SPACES}]+{_END}", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) > WORDS:
            self.clear()
        low = piece.lower()  # may hold a combining mark that the capital letter did not have
        words = low + _END if low.isalpha() else _WORD.sub(_MARKED, low)
        ids = self[piece] = array("I", self._encode(words)).tobytes()
        return ids


class WordEncoder:
    """Ids of whole texts from a ``tokenizers`` vocabulary of lower-case words.

    White space is dropped and every word is encoded by itself, so repeated
    pieces are encoded once, by ``tiktoken``, which merges faster. This needs
    texts in Latin script without the mark of a word's end or the strings of
    special tokens; ``tokenizers`` encodes the others.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        spec = json.loads(content)
        cut = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        end, special = spec["model"].get("end_of_word_suffix"), [t["content"] for t in spec["added_tokens"]]
        self._other, self._tokenizer = [_END, *special], Tokenizer.from_str(content)
        self._pieces = _Pieces({t: i for t, i in spec["model"]["vocab"].items() if t not in special}, end) if cut == CUT and end else None

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self._pieces is None or not (text.isascii() or max(text) < "\u0180") or any(s in text for s in self._other):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self._pieces.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def _word_encoder(content: str) -> WordEncoder:
    return WordEncoder(content)


def _schema(length: int, wide: bool) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint32() if wide else pa.uint16(), length)), ("mask", pa.list_(pa.uint8(), length // 8)),
                      ("ended", pa.list_(pa.int64())), ("last", pa.list_(pa.int32()))])


class TokenFileWriter:
    """Writes documents one after another into sequences of one length, a multiple of 8; ids from 65,536 on need ``wide``."""

    def __init__(self, sink: pa.NativeFile, length: int = LENGTH, wide: bool = False):
        if length < 8 or length % 8:
            raise ValueError("length must be a multiple of 8")
        self._length, self._schema = length, _schema(length, wide)
        self._file = pa.ipc.new_file(sink, self._schema)
        self._ids, self._size, self._ends, self._docs = [], 0, [], []
        self.documents = self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document; ``ids`` are little-endian unsigned 32-bit numbers, at least one."""
        self._ids.append(ids)
        self._size += len(ids) // 4
        self._ends.append(self._size - 1)
        self._docs.append(doc_id)
        self.documents += 1
        self.tokens += len(ids) // 4
        if self._size >= SEQUENCES * self._length:
            self._write(self._size // (SEQUENCES * self._length) * SEQUENCES)

    def _write(self, sequences: int) -> None:
        """Write so many sequences and keep the rest."""
        length, ids = self._length, np.frombuffer(b"".join(self._ids), "<u4")
        space = sequences * length
        ends = np.array(self._ends, np.int64)
        done = int(np.searchsorted(ends, space))
        full = np.zeros(space, self._schema.field("ids").type.value_type.to_pandas_dtype())
        full[:len(ids)] = ids[:space]
        offsets = pa.array(np.searchsorted(ends[:done], np.arange(sequences + 1) * length).astype(np.int32))
        batch = pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(full), length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(np.arange(space) < len(ids))), length // 8),
            pa.ListArray.from_arrays(offsets, pa.array(self._docs[:done], pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array((ends[:done] % length).astype(np.int32)))], schema=self._schema)
        for at in range(0, sequences, SEQUENCES):
            self._file.write_batch(batch.slice(at, SEQUENCES))
        rest = ids[space:]
        self._ids, self._size, self._ends, self._docs = [rest.tobytes()], len(rest), (ends[done:] - space).tolist(), self._docs[done:]

    def close(self) -> None:
        if self._size:
            self._write(-(-self._size // self._length))
        self._file.close()


class TokenFile:
    """Random access to the sequences of one file."""

    def __init__(self, source: str | pa.NativeFile):
        self._file = pa.ipc.open_file(pa.memory_map(source) if isinstance(source, str) else source)
        last = self._file.num_record_batches - 1
        self._sequences = max(last, 0) * SEQUENCES + (self._file.get_batch(last).num_rows if last >= 0 else 0)

    def __len__(self) -> int:
        return self._sequences

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask bits of sequence ``i``, as views of the file."""
        if not 0 <= i < self._sequences:
            raise IndexError(i)
        batch, row = self._file.get_batch(i // SEQUENCES), i % SEQUENCES
        return tuple(batch.column(c)[row].values.to_numpy(zero_copy_only=True) for c in ("ids", "mask"))

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._file.get_batch, range(self._file.num_record_batches))


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _write_part(tokenizer: Broadcast, folder: str, length: int, end: int, wide: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closing, writer = _word_encoder(tokenizer.value).encode, np.array([end], "<u4").tobytes(), None
        number = TaskContext.get().partitionId()
        # A repeated task writes a file of its own; only files of tasks that succeeded are returned.
        path = f"{folder}/part-{number:06d}-{uuid.uuid4().hex[:8]}.arrow"
        system, place = _opened(path)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if writer is None:
                    system.create_dir(os.path.dirname(place), recursive=True)
                    sink = system.open_output_stream(place)
                    writer = TokenFileWriter(sink, length, wide)
                writer.add(doc_id, encode(text.as_py() or "") + closing)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"file": path, "number": number, "documents": writer.documents, "tokens": writer.tokens}])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, length: int = LENGTH, end: int = END) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write them to ``folder``: ``(file, number, documents, tokens, start)`` per file.

    Documents are in ascending order of ``doc_id`` within and across files,
    null ids first, rows that repeat an id by their texts. ``start`` counts
    the tokens of all earlier files. A null or empty text is its closing id
    alone. ``folder`` must be one that all executors and ``pyarrow`` can
    write to. An empty table makes no file.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = share_tokenizer(spark, tokenizer or default_tokenizer("word_bpe_49k.json"))
    spec = json.loads(shared.value)
    wide = max([end, *spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]) >= 1 << 16
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_text"))
    parts = rows.repartitionByRange("doc_id", "_text").sortWithinPartitions("doc_id", "_text").select("doc_id", "text")
    files = stored(parts.mapInArrow(_write_part(shared, folder, length, end, wide), _FILES))
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document of the files with its place and the checksum of its ids."""
    for batch in batches:
        for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
            system, place = _opened(path)
            held = TokenFile(place if isinstance(system, fs.LocalFileSystem) else system.open_input_file(place))
            n = check = 0  # of the document that the last batch did not end
            for part in held.batches():
                ids = part.column("ids").flatten().to_numpy().astype("<u4")
                tokens = int(np.bitwise_count(part.column("mask").flatten().to_numpy()).sum())
                ended = part.column("ended")
                lasts = part.column("last").flatten().to_numpy() + np.repeat(np.arange(part.num_rows), ended.value_lengths()) * (len(ids) // part.num_rows)
                rows, at = [], 0
                for doc_id, last in zip(ended.flatten().to_pylist(), lasts.tolist()):
                    check = zlib.crc32(ids[at:last + 1], check)
                    n += last + 1 - at
                    rows.append((doc_id, start, n, check))
                    start, at, n, check = start + n, last + 1, 0, 0
                n, check = n + tokens - at, zlib.crc32(ids[at:tokens], check)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents in the files of :func:`write_token_files`: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the tokens of all documents before, ``n_tokens`` those
    of the document with its closing id.
    """
    prepare_workers(files.sparkSession)
    spread = files.select("file", "start").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(_read_part, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all rows of ``documents`` to the scratch folder and read the files back."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return read_token_files(write_token_files(docs, scratch_path(spark, "token-files")))
