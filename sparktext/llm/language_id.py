"""Language identification with blended-spectrum string kernels.

A text is the set of its letter n-grams of one to four characters (the
blended spectrum, by presence, not by count). The kernel of two texts is the
share of n-grams they have in common. Kernel values against a few hundred
landmark texts give each text a short vector (Nyström approximation), on
which one ridge regression per language is trained against all others.
Texts are scored in batches by matrix products.

n-grams are hashed to a fixed number of columns, so the model's size does not
depend on the corpus. A long text would fill these columns, so it is cut into
parts of one size, all of which are scored and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparktext.llm.rows import with_ids
from sparktext.llm.workers import prepare_workers
from sparktext.session import materialize
from sparktext.sources.tables import table_path

COLUMNS = 1 << 13  # hashed n-grams
SIZES = (1, 2, 3, 4)  # characters in an n-gram
PER_LANGUAGE = 400  # labelled texts of each language that train the model, drawn by a hash of their ids
LANDMARKS = 192
RIDGE = 1e-2
UNKNOWN = "und"
PART = 4096  # characters of a text that are scored together, at most
ROWS = 128  # parts in one matrix product
FOLDS = 3  # groups of the labelled texts, each scored by a model of the others
CUTS = (PART, 1024, 256, 64, 16)  # characters to which labelled texts are cut to see how short texts score
MARGIN = 0.8  # of the lowest score seen


def _letters() -> np.ndarray:
    """Lower-case letter for each 16-bit code unit, space for what is no letter."""
    out = np.full(1 << 16, 32, np.uint16)
    for c in range(1 << 16):
        if 0xD800 <= c < 0xE000:
            out[c] = c  # half of a character beyond 16 bits
        elif chr(c).isalpha():
            low = chr(c).lower()
            out[c] = ord(low) if len(low) == 1 else c
    return out


_TABLE: list[np.ndarray] = []


def text_parts(text: str | None) -> list[np.ndarray]:
    """The whole text as letters and spaces, in parts of about equal size."""
    if not _TABLE:
        _TABLE.append(_letters())
    units = np.frombuffer((text or "").encode("utf-16-le", "surrogatepass"), np.uint16)
    return [_TABLE[0][part] for part in np.array_split(units, max(1, -(-len(units) // PART)))]


def presence(part: np.ndarray, row: np.ndarray) -> None:
    """Mark in ``row`` the hashed n-grams of a part."""
    code = part.astype(np.uint32)
    gram = np.zeros(len(code), np.uint32)
    for n in range(1, max(SIZES) + 1):
        gram = gram[:len(code) - n + 1] * np.uint32(0x01000193) + code[n - 1:]
        if not len(gram):
            break
        if n in SIZES:
            row[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)] = 1


class KernelModel:
    """Ridge regression per language on kernel values against landmark texts."""

    def __init__(self, texts: np.ndarray, labels: np.ndarray, landmarks: int = LANDMARKS, ridge: float = RIDGE):
        self.languages = np.unique(labels)
        pick = np.concatenate([np.flatnonzero(labels == g)[:max(1, -(-landmarks // len(self.languages)))] for g in self.languages])
        self.landmarks = self._scaled(texts[pick]).T.copy()
        inner = self.landmarks.T @ self.landmarks
        values, vectors = np.linalg.eigh(inner.astype(np.float64))
        keep = values > 1e-6 * values.max(initial=1)
        project = vectors[:, keep] / np.sqrt(values[keep])
        x = np.column_stack((self._scaled(texts) @ self.landmarks @ project, np.ones(len(texts))))
        y = np.where(labels[:, None] == self.languages[None, :], 1.0, 0.0)
        solved = np.linalg.solve(x.T @ x + ridge * len(texts) / len(self.languages) * np.diag([1.0] * (x.shape[1] - 1) + [1e-6]), x.T @ y)
        self.weights = (project @ solved[:-1]).astype(np.float32)
        self.offset = solved[-1].astype(np.float32)

    @staticmethod
    def _scaled(texts: np.ndarray) -> np.ndarray:
        x = texts.astype(np.float32)
        return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))

    def scores(self, texts: np.ndarray) -> np.ndarray:
        """Score of each row for each language: about 1 for its own, 0 for others."""
        return self._scaled(texts) @ self.landmarks @ self.weights + self.offset


def _size_class(texts: np.ndarray) -> np.ndarray:
    """Rows of one class differ at most by two in their number of n-grams."""
    return np.log2(np.maximum(texts.sum(axis=1, dtype=np.int64), 1)).astype(int)


def least_scores(texts: np.ndarray, labels: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Per size class the score under which a text is in none of the languages.

    The model is fitted to 1 for a text's language and 0 for others, so half
    of that separates them. Short texts score lower; for them it is a little
    less than the lowest score of labelled texts that the model has not seen.
    ``texts`` holds each labelled text several times, cut to several lengths,
    with the ``whole`` one first, so there are texts of all sizes. Below the
    smallest everything passes. With one language nothing can be told apart.
    """
    sizes, scores, fold = _size_class(texts), np.ones(len(texts)), np.cumsum(whole) % FOLDS
    for k in range(FOLDS):
        others, own = whole & (fold != k), fold == k
        if others.any() and own.any():
            scores[own] = KernelModel(texts[others], labels[others]).scores(texts[own]).max(axis=1)
    least = np.zeros(COLUMNS.bit_length())
    for k in np.unique(sizes):
        least[k] = min(0.5, MARGIN * scores[sizes == k].min())
    return np.maximum.accumulate(least)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of one part of each text, and of shorter pieces of that part."""
    for batch in batches:
        bits = []
        for text in batch.column("text"):
            parts = text_parts(text.as_py())
            part = parts[len(parts) // 2]  # neither a heading nor a closing
            rows = np.zeros((len(CUTS), COLUMNS), np.uint8)
            for row, length in zip(rows, CUTS):
                start = max(0, (len(part) - length) // 2)
                presence(part[start:start + length], row)
            bits.append([np.packbits(row).tobytes() for row in rows])
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(bits, pa.list_(pa.binary()))], names=["lang", "bits"])


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> KernelModel | None:
    """Fit the model on ``labelled(doc_id, text, lang)``.

    At most ``per_language`` texts of each language are used, those with the
    smallest hash of their id; only their n-gram bits (5 kB a text) reach the
    driver. Rows without text or language are skipped. Returns null when no
    labelled text is left.
    """
    prepare_workers(labelled.sparkSession)
    usable = labelled.where("lang is not null and doc_id is not null").where(_has_letters())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = materialize(usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
                         .where(F.col("place") <= per_language).select("doc_id").distinct())
    rows = (with_ids(usable.select("doc_id", "text", "lang"), chosen)
            .select("lang", "text").mapInArrow(_training_rows, "lang string, bits array<binary>").toPandas())
    if rows.empty:
        return None
    rows["first"] = rows["bits"].map(lambda b: b[0])
    rows = rows.sort_values(["lang", "first"], ignore_index=True).sample(frac=1, random_state=7)  # landmarks are then a fair draw
    bits = np.unpackbits(np.frombuffer(b"".join(b for own in rows["bits"] for b in own), np.uint8).reshape(-1, COLUMNS // 8), axis=1)
    labels, whole = np.repeat(rows["lang"].to_numpy(dtype=str), len(CUTS)), np.arange(len(bits)) % len(CUTS) == 0
    model = KernelModel(bits[whole], labels[whole])
    model.least = least_scores(bits, labels, whole)
    return model


def _has_letters() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _score(model: Broadcast):
    def run(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, letters in parts:
            lang, score, least = np.full(len(text), UNKNOWN, object), np.zeros(len(text)), np.ones(len(text))
            if model.value is not None:
                known = np.flatnonzero(letters.to_numpy(bool))
                total, weight, size = np.zeros((len(text), len(model.value.languages))), np.zeros(len(text)), np.zeros(len(text), int)
                for rows in _chunks((i, part) for i in known for part in text_parts(text.iat[i])):
                    seen = np.zeros((len(rows), COLUMNS), np.uint8)
                    for row, (_, part) in zip(seen, rows):
                        presence(part, row)
                    own, letters_seen = np.array([i for i, _ in rows]), np.array([(part != 32).sum() for _, part in rows])
                    np.add.at(total, own, model.value.scores(seen) * letters_seen[:, None])
                    np.add.at(weight, own, letters_seen)
                    np.maximum.at(size, own, _size_class(seen))
                mean = total[known] / np.maximum(weight[known], 1)[:, None]
                if len(known):
                    lang[known], score[known] = model.value.languages[mean.argmax(axis=1)], np.clip(mean.max(axis=1), 0, 1)
                    least[known] = model.value.least[size[known]]
            yield pd.DataFrame({"lang": lang, "score": score, "least": least})
    return run


def _chunks(parts: Iterator[tuple[int, np.ndarray]]) -> Iterator[list[tuple[int, np.ndarray]]]:
    while rows := list(islice(parts, ROWS)):
        yield rows


def _found(spark: SparkSession, model: KernelModel | None) -> Column:
    """Language of ``text``, its score, and the least score of a text of that size in a learned language."""
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, least double")
    def predict(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        yield from _score(shared)(parts)
    return predict(F.col("text"), _has_letters())


def with_language(docs: DataFrame, model: KernelModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, judged from the whole ``text`` alone.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text when there is no model. All rows and other columns stay, also
    repeated rows; columns named like the two new ones are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return (docs.select(*kept, _found(docs.sparkSession, model).alias("_found"))
            .select(*kept, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")))


def held_out() -> Column:
    """True for the third of the documents that never trains the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Train on two thirds of ``docs``, predict all of them: ``(doc_id, held_out, lang_pred, score)``."""
    model = train(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def keep_identified(docs: DataFrame, least: float | None = None) -> DataFrame:
    """``docs`` without the texts that no learned language fits: ``und``, or a score under ``least``.

    Without ``least`` the labelled texts show which scores are too low (see
    :func:`least_scores`). Null texts and texts without a letter go, repeated
    rows stay or go together, and columns stay as they are. Without any
    labelled text no language is known and everything goes; an empty table
    gives an empty result.
    """
    found = docs.withColumn("_found", _found(docs.sparkSession, train(docs)))
    lowest = F.col("_found.least") if least is None else F.lit(least)
    return found.where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= lowest)).drop("_found")


def predicted_languages_table(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of ``documents``."""
    return predicted_languages(spark.read.parquet(table_path(folder, "documents")))
