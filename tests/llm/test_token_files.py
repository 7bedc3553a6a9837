"""Token files against the tokenizer itself, on made-up texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sparktext.llm.token_files import SEQUENCES, TokenFile, TokenFileWriter, WordEncoder, read_token_files, write_token_files
from sparktext.llm.tokens import default_tokenizer

TEXTS = ["Hello world's  end", None, "", " \n\t ", "a\tb c\x1cd  ́e", "<|endoftext|>x <|endoftext|> y", "日本 🙂 é é",
         "x" * 50_000, "don't 'S a1b22!!", "one two " * 20_000]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(default_tokenizer("word_bpe_49k.json"))


def test_words_encode_as_whole_texts_do(tokenizer):
    r, own = random.Random(2), WordEncoder(open(default_tokenizer("word_bpe_49k.json"), encoding="utf-8").read())
    signs, latin = "aAbé's  \n\t  ́.,!12日<|>endoftextΣİ", "".join(map(chr, range(0x250))) + "aet's  " * 60
    texts = [x or "" for x in TEXTS] + ["".join(r.choice(x) for _ in range(r.randint(0, 40))) for _ in range(3000) for x in (signs, latin)]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]


def test_round_trip(spark, tokenizer, tmp_path):
    rows = [(i * 37 % 101, t) for i, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as start", "2 as file", "3 as _text")
    files = write_token_files(docs, str(tmp_path / "out"), length=64)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(files).collect()}
    start, want = 0, {}
    for doc_id, text in sorted(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == want
    empty = write_token_files(docs.where("false"), str(tmp_path / "none"))
    assert empty.count() == 0 and read_token_files(empty).count() == 0


def test_sequences_are_views_of_the_file(tmp_path):
    path, r = str(tmp_path / "x.arrow"), np.random.default_rng(1)
    docs = [r.integers(2, 9, n).astype("<u4") for n in (1, 7, 8, 16, 8 * SEQUENCES * 2 + 3, 2, 30)]
    with pa.OSFile(path, "wb") as sink:
        writer = TokenFileWriter(sink, 8)
        for i, ids in enumerate(docs):
            writer.add(i, ids.tobytes())
        writer.close()
    held, stream = TokenFile(path), np.concatenate(docs)
    assert len(held) == -(-len(stream) // 8) and writer.tokens == len(stream)
    ids, mask = map(np.concatenate, zip(*(held[i] for i in range(len(held)))))
    assert (ids[:len(stream)] == stream).all() and (ids[len(stream):] == 0).all()
    assert np.flatnonzero(np.unpackbits(mask)).tolist() == list(range(len(stream)))
    assert not held[3][0].flags.owndata and not held[3][0].flags.writeable
    with pytest.raises(IndexError):
        held[len(held)]
