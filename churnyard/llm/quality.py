"""Document quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed text statistics. The two quality classes are
normal distributions over such vectors, each with a covariance of its own. The covariances are
shrunk towards their diagonal, which keeps them invertible when a statistic hardly varies in one
class. A score is the logistic function of the difference of both log densities and log priors;
squared Mahalanobis distances come from each class's Cholesky factor, computed once per model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnyard.llm.storage import RunFolder
from churnyard.llm.textbytes import LOWER, SPACE, TextSlice, hash_spans, text_slices, word_spans

STATISTICS = (
    "bytes", "words", "word_length", "capitals", "marks", "signs", "digits",
    "repeated_neighbours", "distinct_words", "most_frequent_word", "short_lines",
)

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[33, 63]] = True  # ! ?
_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[[34, 39, 40, 41, 44, 45, 46, 47, 58, 59]] = True  # " ' ( ) , - . / : ;
_SIGN = ~(_LETTER | _DIGIT | _MARK | _PLAIN | SPACE)


def text_statistics(part: TextSlice) -> np.ndarray:
    """One row per text with the ``STATISTICS``, on scales where they are closer to normal."""
    data, edges = part.data, part.offsets

    def total(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate((np.zeros(1), np.cumsum(values, dtype=np.float64)))
        return np.diff(sums[at])

    lower = LOWER[data]
    starts, ends, first = word_spans(lower, edges)
    codes = hash_spans(lower, starts, ends)
    words, size = np.diff(first), np.diff(edges)
    same = np.zeros(len(codes), dtype=bool)
    same[1:] = codes[1:] == codes[:-1]
    same[first[:-1][words > 0]] = False
    distinct, most = np.zeros(len(part)), np.zeros(len(part))
    for row in np.flatnonzero(words).tolist():
        counts = np.unique(codes[first[row] : first[row + 1]], return_counts=True)[1]
        distinct[row], most[row] = len(counts), counts.max()

    def share(part_of: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part_of + 0.5) / (whole + 25.0))

    letters = total(_LETTER[data], edges)
    return np.column_stack(
        [
            np.log1p(size),
            np.log1p(words),
            np.log1p(total(ends - starts, first) / np.maximum(words, 1)),
            share(total(_CAPITAL[data], edges), letters),
            share(total(_MARK[data], edges), size),
            share(total(_SIGN[data], edges), size),
            share(total(_DIGIT[data], edges), size),
            share(total(same, first), words),
            np.log((distinct + 1) / (words + 1)),
            share(most, words),
            share(total(data == 10, edges), words),
        ]
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(part) for part in text_slices(batch.column("text"))]
        flat = np.concatenate(rows).ravel() if rows else np.empty(0)
        edges = np.arange(0, len(flat) + 1, len(STATISTICS), dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(flat))
        yield pa.RecordBatch.from_arrays([batch.column("id"), lists], names=["id", "x"])


@dataclass
class QuadraticDiscriminant:
    """Means, Cholesky factors of the shrunk covariances, and log priors of the classes 0 and 1."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    log_priors: list[float]

    @staticmethod
    def from_moments(moments: list[tuple[float, np.ndarray, np.ndarray]], shrinkage: float) -> "QuadraticDiscriminant":
        """From each class's count, sum of vectors and sum of their outer products."""
        size = len(moments[0][1])
        pooled_count = sum(m[0] for m in moments)
        pooled_mean = sum(m[1] for m in moments) / max(pooled_count, 1)
        pooled = sum(m[2] for m in moments) / max(pooled_count, 1) - np.outer(pooled_mean, pooled_mean)
        scale = np.diag(np.maximum(np.diag(pooled), 1e-6))
        model = QuadraticDiscriminant([], [], [])
        for count, total, products in moments:
            mean = total / count if count else pooled_mean
            own = products / count - np.outer(mean, mean) if count else pooled
            # Small classes lean more on the variances of all rows together.
            weight = min(1.0, shrinkage + size / (count + size))
            model.means.append(mean)
            model.factors.append(np.linalg.cholesky((1 - weight) * own + weight * scale))
            model.log_priors.append(float(np.log((count + 1) / (pooled_count + 2))))
        return model

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        density = []
        for mean, factor, prior in zip(self.means, self.factors, self.log_priors):
            distance = (np.linalg.solve(factor, (x - mean).T) ** 2).sum(axis=0)
            density.append(prior - np.log(np.diag(factor)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = len(STATISTICS)
    sums = np.zeros((2, 1 + size + size * size))
    for batch in batches:
        x = batch.column("x").flatten().to_numpy().reshape(-1, size)
        label = batch.column("label").to_numpy()
        for k in (0, 1):
            own = x[label == k]
            sums[k] += np.concatenate(([len(own)], own.sum(axis=0), (own.T @ own).ravel()))
    yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(sums.tolist(), pa.list_(pa.float64()))], names=["label", "sums"])


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    folder: RunFolder,
    id_column: str = "doc_id",
    text_column: str = "text",
    shrinkage: float = 0.05,
) -> DataFrame:
    """Score every text with a model fitted on all labelled rows.

    ``labels`` is (id, label 0 or 1); rows with null or other labels teach nothing, repeated ones
    count as often as they stand there. Returns (id, score), one row per document: the probability
    of label 1. Null texts score as empty ones. With labels of one class only, or none, the missing
    class takes the statistics of all labelled rows and scores are close to the prior. Other
    columns are ignored and an empty table gives an empty result.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    measured = folder.keep(source.mapInArrow(_measure, "id long, x array<double>"))
    known = labels.toDF("id", "label").where("label in (0, 1)").select(F.col("id").cast("long"), F.col("label").cast("int"))
    sums = (
        measured.join(known, "id").select("label", "x").mapInArrow(_moments, "label int, sums array<double>")
        .select("label", F.posexplode("sums").alias("at", "value")).groupBy("label", "at").agg(F.sum("value").alias("value"))
    )
    size = len(STATISTICS)
    totals = np.zeros((2, 1 + size + size * size))
    for row in sums.collect():  # two classes by a fixed number of moments
        totals[row.label, row.at] = row.value
    model = QuadraticDiscriminant.from_moments(
        [(t[0], t[1 : 1 + size], t[1 + size :].reshape(size, size)) for t in totals], shrinkage
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, size)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(x))], names=["id", "score"])

    return measured.mapInArrow(score, "id long, score double")
