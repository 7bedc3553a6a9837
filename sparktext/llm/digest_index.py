"""A cuckoo filter over live text digests with the full keys stored beside it."""

from __future__ import annotations

import numpy as np

WAYS = 4  # fingerprints in a bucket
KICKS = 200  # moves before the table counts as full
NO_ID = np.iinfo(np.int64).max  # stands for a missing document id


class DigestIndex:
    """Set of digests, each with its smallest document id and its number of documents.

    The filter holds a 16-bit fingerprint of each digest in one of two
    buckets. A digest whose fingerprint is in neither is new for certain and
    needs no further look. A hit is verified against the full keys that the
    bucket points to. When a digest finds no place, the table doubles and is
    filled again from the stored keys. All methods work on whole arrays;
    digests are rows of four unsigned 64-bit numbers, distinct in each call.
    """

    def __init__(self, capacity: int = 1024):
        self.keys = np.empty((0, 4), np.uint64)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.used = 0
        self._clear(max(16, 1 << int(np.ceil(np.log2(capacity / WAYS)))))

    def _clear(self, buckets: int) -> None:
        self.marks = np.zeros((buckets, WAYS), np.uint16)
        self.refs = np.zeros((buckets, WAYS), np.int64)

    def _mark(self, keys: np.ndarray) -> np.ndarray:
        return (keys[:, 0] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys[:, 1] % np.uint64(len(self.marks))).astype(np.int64)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995) & (len(self.marks) - 1))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each digest among the stored keys, -1 where it is not live."""
        found = np.full(len(keys), -1)
        mark, bucket = self._mark(keys), self._bucket(keys)
        for at in (bucket, self._other(bucket, mark)):
            row, way = np.nonzero(self.marks[at] == mark[:, None])
            refs = self.refs[at[row], way]
            same = (self.keys[refs] == keys[row]).all(axis=1)
            found[row[same]] = refs[same]
        return found

    def insert(self, keys: np.ndarray, first: np.ndarray, count: np.ndarray) -> None:
        """Add documents: new digests are stored, live ones take the smaller id and the sum."""
        at = self.find(keys)
        old, new = at >= 0, at < 0
        self.first[at[old]] = np.minimum(self.first[at[old]], first[old])
        self.count[at[old]] += count[old]
        n = int(new.sum())
        while self.used + n > len(self.keys):
            more = max(1024, len(self.keys))
            self.keys = np.concatenate((self.keys, np.zeros((more, 4), np.uint64)))
            self.first = np.concatenate((self.first, np.zeros(more, np.int64)))
            self.count = np.concatenate((self.count, np.zeros(more, np.int64)))
        rows = np.arange(self.used, self.used + n)
        self.keys[rows], self.first[rows], self.count[rows] = keys[new], first[new], count[new]
        self.used += n
        if self.used > 0.9 * self.marks.size or not self._place(rows):
            self._grow()

    def remove(self, keys: np.ndarray) -> None:
        """Delete digests; those that are not live are ignored."""
        at = self.find(keys)
        keys, at = keys[at >= 0], at[at >= 0]
        mark, bucket = self._mark(keys), self._bucket(keys)
        for home in (bucket, self._other(bucket, mark)):
            row, way = np.nonzero((self.marks[home] == mark[:, None]) & (self.refs[home] == at[:, None]))
            self.marks[home[row], way] = 0
        self.count[at] = 0

    def _grow(self) -> None:
        live = np.flatnonzero(self.count[:self.used] > 0)
        buckets = len(self.marks)
        while True:
            buckets *= 2
            self._clear(buckets)
            if len(live) <= 0.9 * self.marks.size and self._place(live):
                return

    def _place(self, rows: np.ndarray) -> bool:
        """Put stored keys into the filter; false when some found no place."""
        bucket, kicks = self._bucket(self.keys[rows]), 0
        flat_marks, flat_refs = self.marks.reshape(-1), self.refs.reshape(-1)
        while len(rows) and kicks < KICKS:
            mark = self._mark(self.keys[rows])
            free = self.marks[bucket] == 0
            other = self._other(bucket, mark)
            bucket = np.where(free.any(axis=1) | ~(self.marks[other] == 0).any(axis=1), bucket, other)
            free = self.marks[bucket] == 0
            way = np.where(free.any(axis=1), free.argmax(axis=1), (rows + kicks) % WAYS)
            slot, winner = np.unique(bucket * WAYS + way, return_index=True)
            out_mark, out_ref = flat_marks[slot], flat_refs[slot]
            flat_marks[slot], flat_refs[slot] = mark[winner], rows[winner]
            moved = out_mark != 0
            again = np.ones(len(rows), bool)
            again[winner] = False
            rows = np.concatenate((rows[again], out_ref[moved]))
            bucket = np.concatenate((bucket[again], self._other(slot[moved] // WAYS, out_mark[moved])))
            kicks += 1
        return not len(rows)

    def live(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys, smallest ids and counts of all live digests."""
        at = np.flatnonzero(self.count[:self.used] > 0)
        return self.keys[at], self.first[at], self.count[at]
