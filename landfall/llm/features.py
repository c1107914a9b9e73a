"""Hashed text features and bounded samples of labelled documents for small linear models."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from landfall.llm.common import add_text_result
from landfall.llm.licenses import words_of

BITS = 18
SIZE = 1 << BITS


def _grade(part: int, whole: int) -> int:
    """``part / whole`` in tenths."""
    return min(10 * part // max(whole, 1), 10)


def feature_ids(text: bytes) -> np.ndarray:
    """Distinct hashed features of a whole text: its words and a few marks of its style
    (length, punctuation, capitals, repeated wording)."""
    words = words_of(text)
    distinct = set(words)
    letters = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(text) - len(text.translate(None, b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
    style = (f" n{len(words).bit_length()}", f" c{_grade(letters, len(text))}", f" p{_grade(marks, len(text))}", f" d{_grade(len(distinct), len(words))}")
    distinct.update(s.encode() for s in style)
    return np.unique(np.fromiter(map(zlib.crc32, distinct), np.uint32, len(distinct)) & np.uint32(SIZE - 1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of at most ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and an integer column ``label``; null rows are ignored and of
    repeated ids the lowest label counts. Only features, not texts, reach the driver."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias("_label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # At most ``most`` rows of two numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = add_text_result(rows, "features", BinaryType(), lambda: lambda t: feature_ids(t).tobytes()).orderBy("doc_id").select("_label", "features").toArrow()
    return [np.frombuffer(f, np.uint32) for f in rows.column("features").to_pylist()], rows.column("_label").to_numpy().astype(np.int64)


class Sparse:
    """Rows of 0/1 features with the products that gradient descent needs. A row is scaled to
    unit length by the square root of its number of features."""

    def __init__(self, rows: list[np.ndarray]):
        sizes = np.array([len(r) for r in rows])
        self.rows, self.columns = np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows).astype(np.int64)
        self.n, self.scale = len(rows), 1 / np.sqrt(np.maximum(sizes, 1))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.n) * self.scale

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, (values * self.scale)[self.rows], SIZE)


def score(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Linear score of one text; ``weights`` has one row for each feature."""
    return weights[features].sum(0) / np.sqrt(max(len(features), 1))


class Descent:
    """AdaGrad steps for one array of parameters."""

    def __init__(self, start: np.ndarray, rate: float):
        self.value, self.rate, self.sum = start, rate, np.full(start.shape, 1e-12)

    def step(self, gradient: np.ndarray) -> None:
        self.sum += gradient**2
        self.value -= self.rate * gradient / np.sqrt(self.sum)
