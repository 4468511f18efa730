"""Language identification with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes.  Filters of several widths
slide over a window; each keeps its strongest response, and a softmax layer
turns those into language probabilities.  A text's probabilities are the mean
over all of its windows, weighted by the bytes they hold.  Training and
prediction are plain numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import held_out

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# One window each of at most this many documents per language is learned from.
SAMPLE_PER_LANGUAGE = 2000
STEPS = 1500
BATCH = 64
UNKNOWN = "und"


@dataclass
class ByteNet:
    """Filter responses are sums of one table row per byte under the filter."""
    languages: list[str]
    tables: list[np.ndarray]  # per width: (width, 256, FILTERS)
    bias: np.ndarray          # (widths * FILTERS,)
    dense: np.ndarray         # (widths * FILTERS, languages)
    offset: np.ndarray        # (languages,)

    def responses(self, x: np.ndarray) -> list[np.ndarray]:
        """Per width, every filter's response at every place of windows ``x``."""
        out = []
        for table in self.tables:
            places = x.shape[1] - len(table) + 1
            out.append(sum(t[x[:, k:k + places]] for k, t in enumerate(table)))
        return out

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled + self.bias, 0) @ self.dense + self.offset
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def padded(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts (the last of each filled with zeros) and how many each has."""
    count = np.array([max(1, -(-len(t) // window)) for t in texts], dtype=np.int64)
    joined = b"".join(t.ljust(n * window, b"\0") for t, n in zip(texts, count.tolist()))
    return np.frombuffer(joined, dtype=np.uint8).reshape(-1, window), count


def train(windows: list[bytes], languages: list[str], steps: int = STEPS, seed: int = 0) -> ByteNet:
    """Fit by Adam on random batches that draw every language equally often."""
    names = sorted(set(languages))
    x, _ = padded([w[:WINDOW] for w in windows])
    y = np.array([names.index(n) for n in languages])
    rng = np.random.default_rng(seed)
    wide = len(WIDTHS) * FILTERS
    net = ByteNet(names, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype("f4") for w in WIDTHS],
                  np.zeros(wide, "f4"), rng.normal(0, 0.3, (wide, len(names))).astype("f4"),
                  np.zeros(len(names), "f4"))
    params = [*net.tables, net.bias, net.dense, net.offset]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    members = [np.flatnonzero(y == c) for c in range(len(names))]
    for step in range(1, steps + 1):
        classes = rng.integers(0, len(names), BATCH)
        rows = np.array([rng.choice(members[c]) for c in classes])
        xb = x[rows]
        maps = net.responses(xb)
        where = [m.argmax(axis=1) for m in maps]
        pooled = np.concatenate([m.max(axis=1) for m in maps], axis=1)
        hidden = np.maximum(pooled + net.bias, 0)
        error = net.probabilities(pooled)
        error[np.arange(BATCH), classes] -= 1
        error /= BATCH
        back = (error @ net.dense.T) * (hidden > 0)
        grads = []
        for i, table in enumerate(net.tables):
            grad, part = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
            for k in range(len(table)):
                seen = np.take_along_axis(xb, where[i] + k, axis=1)
                np.add.at(grad[k], (seen, np.arange(FILTERS)), part)
            grads.append(grad)
        grads += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
        rate = 0.01 * (1 - 0.9 * step / steps)
        for p, g, m, v in zip(params, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return net


def classify(net: ByteNet, texts: list[bytes]) -> np.ndarray:
    """Language probabilities of whole texts."""
    x, count = padded(texts)
    pairs = [[t[a][:, None] + t[a + 1][None] for a in range(0, len(t) - 1, 2)] for t in net.tables]
    pairs = [[p.reshape(-1, FILTERS) for p in ps] for ps in pairs]
    probs = np.empty((len(x), len(net.languages)), "f4")
    for at in range(0, len(x), 128):
        part = x[at:at + 128].astype(np.int32)
        two = (part[:, :-1] << 8) | part[:, 1:]
        pooled = []
        for table, ps in zip(net.tables, pairs):
            places = WINDOW - len(table) + 1
            total = ps[0].take(two[:, :places], axis=0)
            for k, p in enumerate(ps[1:], 1):
                total += p.take(two[:, 2 * k:2 * k + places], axis=0)
            if len(table) % 2:
                total += table[-1].take(part[:, len(table) - 1:], axis=0)
            pooled.append(total.max(axis=1))
        probs[at:at + 128] = net.probabilities(np.concatenate(pooled, axis=1))
    start = np.cumsum(count) - count
    size = np.array([len(t) for t in texts])
    weight = np.full(len(x), float(WINDOW))
    weight[start + count - 1] = np.maximum(size - (count - 1) * WINDOW, 1)
    summed = np.add.reduceat(probs * weight[:, None], start, axis=0)
    return summed / np.add.reduceat(weight, start)[:, None]


def learn(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNet | None:
    """Train on one random window each of a bounded sample of labelled documents.

    Only documents with text and language outside the held-out fifth count;
    at most ``per_language`` of each language, chosen by a hash of the id.
    None if there are none.
    """
    order = F.xxhash64(F.lit("language"), "doc_id")
    usable = F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"))
    # Of a common language only a share goes on, twice as many as are wanted.
    known = docs.where(usable).groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"))
    share = F.col("_order") / F.lit(2.0 ** 64) + 0.5 <= 2.0 * per_language / F.col("_rows")
    start = F.lit(1) + F.pmod(order, F.greatest(F.length("text") - WINDOW, F.lit(1)))
    # Windows are cut out first, so that no whole text is shuffled.
    windows = docs.where(usable).select("lang", "doc_id", order.alias("_order"), F.col("text").substr(
        start.cast("int"), F.lit(WINDOW)).alias("_window"))
    # One row per language is less than the sample itself, which has many windows of each.
    sample = (windows.join(F.broadcast(known), "lang").where(share)
              .withColumn("_n", F.row_number().over(
                  Window.partitionBy("lang").orderBy("_order", "doc_id")))
              .where(F.col("_n") <= per_language)
              .orderBy("lang", "_n").select("lang", "_window").toPandas())
    if sample.empty:
        return None
    return train([w.encode("utf-8", "replace") for w in sample["_window"]], sample["lang"].tolist())


def identified(docs: DataFrame, net: ByteNet | None) -> DataFrame:
    """``docs`` with lang_pred and score (the mean probability of that language).

    Columns that ``docs`` has under these names are replaced.  Texts that are null or have no letter get ``und`` and score 0; so do all
    if there is no model.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    def scored(texts: pa.Array, readable: pa.Array) -> pa.Array:
        names = np.full(len(texts), UNKNOWN, dtype=object)
        scores = np.zeros(len(texts))
        asked = np.flatnonzero(readable.to_numpy(zero_copy_only=False))
        for at in range(0, len(asked), 1000):
            rows = asked[at:at + 1000]
            probs = classify(net, [texts[i].as_py().encode("utf-8", "replace") for i in rows.tolist()])
            names[rows] = np.array(net.languages, dtype=object)[probs.argmax(axis=1)]
            scores[rows] = np.clip(probs.max(axis=1), 0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    found = F.arrow_udf(scored, "lang_pred string, score double")
    return (docs.withColumn("_found", found("text", letters))
            .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")})
            .drop("_found"))


def with_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in some language, by a model learned from them.

    If there is nothing to learn from, all texts with a letter stay.
    """
    net = learn(docs)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return identified(rows, net).where(F.col("lang_pred") != UNKNOWN).select("row.*")
