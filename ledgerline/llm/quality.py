"""Quality classifier: regularised quadratic discriminant over document statistics.

Each text becomes ten numbers (shares of character classes, word length,
repetition), transformed so that they are roughly bell-shaped. Each class gets
a mean and a covariance, shrunk towards the covariance of both classes and a
sphere; a text's score is the posterior of the good class, from the difference
of two Mahalanobis log-densities with cached Cholesky factors.

Means and covariances come from sums over all labelled rows, so fitting costs
one aggregation and the driver sees a few hundred numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import slices, text_bytes

SHRINKAGE = 0.1
RIDGE = 1e-3
PRIOR = 60.0
STATISTICS = ("length", "upper", "symbols", "digits", "newlines", "stops", "other_letters", "word_length", "new_words", "new_lines")


def text_statistics(text: np.ndarray) -> list[float]:
    """The transformed statistics of one text, given as its UTF-8 bytes; defined for an empty text too.

    Every share counts ``PRIOR`` characters of ordinary prose on top, so a text
    of a few words isn't judged by one full stop.
    """
    seen = np.bincount(text, minlength=256)
    size = len(text) + PRIOR
    upper, lower, other = seen[65:91].sum(), seen[97:123].sum(), seen[128:].sum()
    blanks, digits, stops = seen[9:14].sum() + seen[32], seen[48:58].sum(), seen[44] + seen[46]
    symbols = len(text) - upper - lower - other - blanks - digits - stops
    data = text.tobytes()
    words, lines = data.split(), data.split(b"\n")
    shares = [upper / (upper + lower + PRIOR), symbols / size, digits / size, (seen[10] + 0.005 * PRIOR) / size, (stops + 0.02 * PRIOR) / size, other / size]
    return [
        float(np.log(size)), *np.sqrt(shares).tolist(), float(np.log(size / (len(words) + PRIOR / 6))),
        float(np.log(len(set(words)) + 10) / np.log(len(words) + 10)), (len(set(lines)) + 4) / (len(lines) + 4),
    ]


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``x`` of its statistics."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                rows = [text_statistics(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "x": pa.array(rows, pa.list_(pa.float64()))})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, x array<double>")


@dataclass
class QuadraticDiscriminant:
    """Two Gaussian classes; ``factors`` are the inverse Cholesky factors of their covariances."""

    log_prior: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        density = []
        for prior, mean, factor in zip(self.log_prior, self.means, self.factors):
            z = (x - mean) @ factor.T
            density.append(prior + np.log(np.diag(factor)).sum() - 0.5 * (z * z).sum(axis=1))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Fit from all rows of ``label`` (0 or 1) and ``x``; other labels are ignored.

    A class without rows gets the moments of the other one, so the score is
    then its prior alone.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    x = [F.col("x")[i] for i in range(d)]
    moments = labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count("*"), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    counts, means, covariances = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for label, n, *values in moments:
        counts[label], means[label] = n, np.array(values[:d]) / n
        for (i, j), total in zip(pairs, values[d:]):
            covariances[label, i, j] = covariances[label, j, i] = total / n - means[label, i] * means[label, j]
    if not counts.sum():
        covariances[:] = np.eye(d)
    for label in (0, 1):
        if not counts[label]:
            means[label], covariances[label] = means[1 - label], covariances[1 - label]
    pooled = np.average(covariances, axis=0, weights=counts + 1)
    shrunk = (1 - shrinkage) * covariances + shrinkage * pooled + RIDGE * np.eye(d)
    return QuadraticDiscriminant(np.log((counts + 1) / (counts.sum() + 2)), means, np.linalg.inv(np.linalg.cholesky(shrunk)))


def score(statistics: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """``doc_id, score`` for each row of statistics."""

    def run(batches):
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(STATISTICS))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(model.score(x))})

    return statistics.select("doc_id", "x").mapInArrow(run, "doc_id long, score double")
