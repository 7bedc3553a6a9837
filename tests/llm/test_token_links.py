"""Token links against a plain computation with both tokenizers, on made-up texts."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np

from sparktext.llm import token_links
from sparktext.llm.tokens import default_tokenizer

TEXTS = ["Hello worlds, unbelievable tokenisation!", "the cat and the hat and the bat", "the the the the cat", None, "", " ", "a ▁ b", "日本 🙂 naïve",
         "<s>x</s> <|endoftext|> <unk>", "tab\there\n\nthere  ", "y" * 3000, "a  b   c \n d\n e \x1c f  g", "it 's  's 12 1 2 ,, , ", " lead", "é ́ x", "the cat " * 5000, "x\u0000y"]


def byte_of():
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain_links(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    first, second, byte = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=default_tokenizer("piece_bpe_32k.model")), byte_of()
    first.encode_special_tokens = True
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
            found.append((0, 0, [], ""))
            continue
        ends_a, ends_b = (np.cumsum([len(x) for x in side]).tolist() for side in (bytes_a, bytes_b))
        links, groups, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            links.append((a[k - 1], b[m - 1]))
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        found.append((len(a), len(b), links, sha256(";".join(groups).encode()).hexdigest()))
    return found


def test_links_and_counts(spark):
    texts = TEXTS * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as a", "2 as docs", "3 as number")
    plain = plain_links(texts)
    count = Counter(link for _, _, links, _ in plain for link in links)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    got = {r.doc_id: tuple(r)[1:] for r in token_links.linked_tokens(docs).collect()}
    assert got == {i: (n_a, n_b, len(links), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), groups)
                   for i, (n_a, n_b, links, groups) in enumerate(plain)}
    assert sum(n_a > 0 for n_a, *_ in got.values()) >= 16
    _, postings = token_links.token_index(docs)
    held = Counter(x for _, _, links, _ in plain for x in set(links))
    assert {(r.a, r.b): (r.documents, r.links) for r in token_links.pair_counts(postings).collect()} == {x: (held[x], count[x]) for x in count}
    assert token_links.linked_tokens(docs.where("false")).count() == 0


def test_packed_documents():
    r = np.random.default_rng(3)
    for n in (1, 9, token_links.DENSE, token_links.DENSE + 1, 30_000):
        docs = np.sort(r.choice(token_links.CHUNK, n, replace=False))
        held = token_links.packed(docs)
        assert len(held) <= token_links.CHUNK // 8 and (token_links.unpacked(held, n) == docs).all()
