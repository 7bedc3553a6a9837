"""Fast byte-level BPE encoding with the vocabulary of a ``tokenizers`` JSON file.

The ids are those of the ``tokenizers`` library for the same file; the
merging runs in ``tiktoken``, which is about four times as fast. No special
token is put around a text, but where a text holds the string of one, that
string is one token.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

# How byte-level BPE cuts text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """The tokenizer file's content (one to two MB) for every executor."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character; this maps them back."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    def __init__(self, content: str):
        import tiktoken

        spec = json.loads(content)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        byte = printable_bytes()
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._special = list(special)
        self._encoding = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        widths = ranks | {token.encode(): i for token, i in special.items()}
        self.widths = np.zeros(max(widths.values()) + 1, np.int64)  # bytes of each token
        for token, i in widths.items():
            self.widths[i] = len(token)

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if any(s in text for s in self._special):
            return np.array(self._encoding.encode(text, allowed_special="all"), np.uint32)
        return self.encode_plain(text)  # the same without a search for special tokens

    def encode_plain(self, text: str) -> np.ndarray:
        """Ids of ``text`` where the strings of special tokens are text like any other."""
        return np.array(self._encoding.encode_ordinary(text), np.uint32)


@functools.lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """One encoder per Python process and file."""
    return Encoder(content)
