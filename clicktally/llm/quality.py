"""Document quality by a regularised quadratic discriminant.

Each text becomes a few transformed statistics: shares of character kinds,
word and line lengths and how much of it repeats.  Each class is a normal
distribution over them whose covariance is shrunk towards the pooled one and
its diagonal.  The score is the logistic function of the difference of the
log-densities, which come from Mahalanobis distances under cached Cholesky
factors.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import held_out, stored

THRESHOLD = 0.3
SHRINK_TO_POOLED = 0.1
SHRINK_TO_DIAGONAL = 0.05

# Kinds of bytes; bytes above 127 belong to letters outside ASCII.
_KINDS = {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": b" \t\r\v\f",
          "line": b"\n", "stop": b".,;:'\"()-", "mark": b"!?", "foreign": range(128, 256)}
_TABLE = np.full(256, len(_KINDS), dtype=np.int64)  # the last kind: all other symbols
for _i, _bytes in enumerate(_KINDS.values()):
    _TABLE[list(_bytes)] = _i
SHARES = [*_KINDS, "symbol"]
# Every text counts as if this much ordinary prose came with it, so that a few
# characters say little: bytes of each kind, ten words and one line.
PROSE = np.array([48, 1.2, 0.2, 9, 0.3, 1.2, 0.1, 0.8, 0.2])
FEATURES = [*SHARES, "length", "word_length", "line_length", "distinct_words", "distinct_lines",
            "echoed_words"]


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of transformed statistics per text; an empty text has its own."""
    out = np.zeros((len(texts), len(FEATURES)))
    for i, text in enumerate(texts):
        kinds = np.zeros(len(SHARES))
        for at in range(0, len(text), 1 << 20):
            kinds += np.bincount(_TABLE[np.frombuffer(text[at:at + (1 << 20)], np.uint8)], minlength=len(SHARES))
        words, lines = text.split(), text.split(b"\n")
        size, n = len(text) + PROSE.sum(), len(words) + 10
        out[i] = [*np.log((kinds + PROSE) / size), np.log(size), np.log(size / n),
                  np.log(size / (len(lines) + 1)),
                  # The share of distinct words falls with length by itself.
                  np.log((len(set(words)) + 10) / n) + 0.12 * np.log(n),
                  np.log((len(set(lines)) + 1) / (len(lines) + 1)),
                  np.log((sum(map(eq, words, words[1:])) + 0.2) / n)]
    return out


@dataclass
class Discriminant:
    """Means, inverted Cholesky factors and log-densities' constants of classes 0 and 1."""
    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [c - 0.5 * np.square((x - m) @ f).sum(axis=1)
                   for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> Discriminant:
    """From each class's row count, sums and sums of products; both need rows."""
    means = sums / counts[:, None]
    spread = squares / counts[:, None, None] - np.einsum("ci,cj->cij", means, means)
    pooled = np.einsum("c,cij->ij", counts / counts.sum(), spread)
    factors, constants = [], []
    for n, own in zip(counts, spread):
        cov = (1 - SHRINK_TO_POOLED) * own + SHRINK_TO_POOLED * pooled
        cov = (1 - SHRINK_TO_DIAGONAL) * cov + SHRINK_TO_DIAGONAL * np.diag(np.diag(pooled))
        lower = np.linalg.cholesky(cov + 1e-4 * np.eye(len(cov)))
        factors.append(np.linalg.inv(lower).T)
        constants.append(float(np.log(n / counts.sum()) - np.log(np.diag(lower)).sum()))
    return Discriminant(list(means), factors, constants)


def _statistics(texts: pa.Array) -> pa.Array:
    found = statistics([(t.as_py() or "").encode("utf-8", "replace") for t in texts])
    return pa.array(list(found), pa.list_(pa.float64()))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and statistics of every whole text; null ones count as empty.

    The rows are stored, as both learning and scoring read them: texts are
    gone through once and never shuffled.
    """
    found = F.arrow_udf(_statistics, "array<double>")("text").alias("statistics")
    return stored(docs.select("doc_id", found), "statistics")


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), len(FEATURES))


def learn(known: DataFrame, labels: DataFrame, label: str = "quality") -> Discriminant | None:
    """Fit on every labelled row of ``known`` (doc_id, statistics) outside the held-out fifth.

    Each class is summed up on the executors, so only its counts, sums and
    products reach the driver.  None if a class has no rows.
    """
    told = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", label)
    rows = known.join(told, "doc_id").select(label, "statistics")

    def summed(batches):
        totals = {}
        for batch in batches:
            x, y = _rows(batch["statistics"]), batch[label].to_numpy()
            for c in np.unique(y).tolist():
                own = x[y == c]
                part = np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
                totals[c] = totals.get(c, 0) + part
        for c, t in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([c] * len(t), pa.int32()), pa.array(range(len(t)), pa.int32()), pa.array(t)],
                names=["class", "place", "value"])

    parts = (rows.mapInArrow(summed, "class int, place int, value double")
             .groupBy("class", "place").agg(F.sum("value").alias("value")).orderBy("class", "place").toPandas())
    if parts["class"].nunique() < 2:
        return None
    totals, d = parts["value"].to_numpy().reshape(2, -1), len(FEATURES)
    return fit(totals[:, 0], totals[:, 1:d + 1], totals[:, d + 1:].reshape(2, d, d))


def rated(known: DataFrame, model: Discriminant | None, threshold: float = THRESHOLD) -> DataFrame:
    """``known`` (doc_id, statistics) with score (0 to 1) and predicted (1 from ``threshold`` on).

    Without a model all scores are 0.5.
    """
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(_rows(column)))

    score = F.arrow_udf(scored, "double")("statistics") if model else F.lit(0.5)
    return (known.withColumn("score", score)
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
