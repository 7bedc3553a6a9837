"""Hashed words and word shingles of whole texts, computed on byte buffers with NumPy.

A word is a maximal run of bytes other than space and the controls 9 to 13,
with A-Z lower-cased. A shingle is ``width`` consecutive words; a text with
fewer words has one shingle, its whole word sequence; a text without words
(null, empty or blank) has none. Words and shingles are 64-bit hashes.

Texts are hashed in groups of about ``SEGMENT`` bytes, and a longer text in
segments cut at white space, so temporary arrays stay small for any input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SEGMENT = 1 << 18
WIDTH = 5
_ODD = 0x9E3779B97F4A7C15
_BASE = np.uint64(_ODD)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_VALUE[_IS_SPACE] = 0


class _Powers:
    """Powers of the odd base and of its inverse modulo 2**64, extended on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            up = np.full(n + SEGMENT, _BASE, np.uint64)
            down = np.full(n + SEGMENT, np.uint64(pow(_ODD, -1, 1 << 64)), np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return cls.up, cls.down


def _hash_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of ``data`` (already lower-cased)."""
    buf = np.frombuffer(data, np.uint8)
    space = _IS_SPACE[buf]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    up, down = _Powers.upto(len(buf))
    sums = np.add.reduceat(_BYTE_VALUE[buf] * up[:len(buf)], starts)
    return starts, mix(sums * down[starts])


def _long_text_words(data: bytes) -> np.ndarray:
    parts, at = [], 0
    while at < len(data):
        end = min(len(data), at + SEGMENT)
        while end < len(data) and not _IS_SPACE[data[end]]:
            end += 1
        parts.append(_hash_bytes(data[at:end])[1])
        at = end
    return np.concatenate(parts)


def word_groups(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of consecutive texts, in groups: ``(hashes, words per text)``."""
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()  # bytes: only A-Z change
        if held and size + len(data) > SEGMENT:
            yield _group_words(held)
            held, size = [], 0
        if len(data) > SEGMENT:
            words = _long_text_words(data)
            yield words, np.array([len(words)])
        else:
            held.append(data)
            size += len(data) + 1
    if held:
        yield _group_words(held)


def _group_words(held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([len(x) + 1 for x in held])
    starts, hashes = _hash_bytes(b" ".join(held))
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def group_shingles(words: np.ndarray, counts: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a group in text order, repeats included, and their number per text."""
    n = len(words)
    mixed = [mix(words + np.uint64(i)) for i in range(width)]
    whole = np.zeros(n, np.uint64)  # the shingle that starts at each word, if its text is long enough
    for i in range(min(width, n)):
        whole[:n - i] = whole[:n - i] * _BASE + mixed[i][i:]
    whole = mix(whole)
    ends = np.cumsum(counts)
    keep = np.ones(n, bool)
    for i in range(1, width):  # no shingle starts at the last words of a text
        at = ends[counts >= i] - i
        keep[at] = False
    short = np.flatnonzero((counts > 0) & (counts < width))
    for k in short:
        a, b = ends[k] - counts[k], ends[k]
        value = np.full(1, np.uint64(counts[k]), np.uint64)
        for i in range(a, b):
            value = value * _BASE + mixed[0][i:i + 1]
        whole[a] = mix(value)[0]
        keep[a] = True
    return whole[keep], np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))


def distinct_sorted(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the values of each text and drop its repeats: ``(values, number per text)``."""
    values = values.copy()
    ends = np.cumsum(counts)
    for a, b in zip((ends - counts).tolist(), ends.tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[(ends - counts)[counts > 0]] = True
    total = np.concatenate(([0], np.cumsum(new)))
    return values[new], total[ends] - total[ends - counts]


def sequence_hashes(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each text's whole word sequence (0 without words)."""
    ends = np.cumsum(counts)
    place = np.arange(len(words)) - np.repeat(ends - counts, counts)
    up, _ = _Powers.upto(int(counts.max(initial=0)) + 1)
    sums, some = np.zeros(len(counts), np.uint64), counts > 0
    if len(words):
        sums[some] = np.add.reduceat(mix(words * np.uint64(3) + np.uint64(1)) * up[place], (ends - counts)[some])
    return np.where(some, mix(sums + counts.astype(np.uint64)), np.uint64(0))
