"""Quality of texts: a regularised quadratic discriminant over statistics of the text.

Each text becomes a short vector: shares of character kinds, word and line lengths, and how much
repeats, transformed so that they spread evenly. Good and poor texts get a mean and a covariance each,
shrunk toward their common covariance. The score compares the two log-densities (Mahalanobis
distances by Cholesky factors that are computed once) and the classes' frequencies.

Defined results: an empty or null text has the vector of an empty text. Labels that are null or belong
to no document are not used; without labels of both classes every score is the share of good labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tostador.llm import words as W
from tostador.llm.storage import stored

KINDS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "stop": ".,",
    "call": "!?",
    "sign": "#$%&*+/=@^_~\\",
    "bracket": "|<>{}[]()",
    "quote": "\"'`:;-",
    "line": "\n",
}
FEATURES = 8 + len(KINDS)


def vectors(texts: pa.Array) -> np.ndarray:
    """Statistics of each text of a slice."""
    words = W.split(texts, fold_case=True)
    data, rows = words.data, words.rows
    size, count = np.maximum(np.diff(rows), 1), np.maximum(words.counts(), 1)
    shares = []
    for chars in KINDS.values():
        table = np.zeros(256, bool)
        table[[ord(c) for c in chars]] = True
        shares.append(np.sqrt(W.sums(table[data], rows) / size))
    length = (words.ends - words.starts).astype(np.float64)
    mean = W.sums(length, words.first) / count
    spread = np.sqrt(np.maximum(W.sums(length**2, words.first) / count - mean**2, 0))
    lines = W.hashed(data, rows, *W.runs(data, rows, data != 10), True)
    many = np.maximum(lines.counts(), 1)
    columns = [
        np.log1p(words.counts()),
        np.log1p(mean),
        np.log1p(spread),
        np.sqrt(W.sums(length <= 3, words.first) / count),
        np.log1p(_distinct(words)) - np.log1p(words.counts()),
        _distinct(lines) / many,
        np.log1p(size / many),
        np.sqrt(W.sums(data >= 128, rows) / size),
    ]
    return np.stack(columns + shares, axis=1)


def _distinct(words: W.Words) -> np.ndarray:
    """Number of distinct words of each text."""
    spans = zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)
    return np.array([len(np.unique(words.hashes[a:b])) for a, b in spans], np.float64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in W.text_slices(batch["text"]):
            flat = vectors(batch["text"][start:end]).reshape(-1)
            held = pa.FixedSizeListArray.from_arrays(flat, FEATURES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][start:end], "x": held})


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class the number of rows and the sums of values and products, one cell per row."""
    sums = np.zeros((2, FEATURES + 1, FEATURES + 1))
    for batch in batches:
        x = batch["x"].flatten().to_numpy().reshape(-1, FEATURES)
        x = np.concatenate([np.ones((len(x), 1)), x], axis=1)
        good = batch["quality"].to_numpy(zero_copy_only=False)
        for side in (0, 1):
            sums[side] += x[good == side].T @ x[good == side]
    yield pa.RecordBatch.from_pydict({"cell": np.arange(sums.size), "value": sums.reshape(-1)})


class Discriminant:
    """Two Gaussians from class moments, as means and inverse Cholesky factors."""

    def __init__(self, sums: np.ndarray, shrink: float):
        self.counts = sums[:, 0, 0]
        self.usable = bool((self.counts > 1).all())
        self.share = float(self.counts[1] / max(self.counts.sum(), 1))
        if not self.usable:
            return
        means = sums[:, 0, 1:] / self.counts[:, None]
        own = [s[1:, 1:] / n - np.outer(m, m) for s, n, m in zip(sums, self.counts, means, strict=True)]
        common = sum(n * c for n, c in zip(self.counts, own, strict=True)) / self.counts.sum()
        common = 0.9 * common + 0.1 * np.diag(np.diag(common)) + 1e-4 * np.eye(FEATURES)
        self.means, self.factors, self.logs = means, [], []
        for count, covariance in zip(self.counts, own, strict=True):
            part = max(shrink, FEATURES / (FEATURES + count))
            factor = np.linalg.cholesky((1 - part) * covariance + part * common)
            self.factors.append(np.linalg.inv(factor).T)
            self.logs.append(np.log(count / self.counts.sum()) - np.log(np.diag(factor)).sum())

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.usable:
            return np.full(len(x), self.share)
        poor, good = (
            log - 0.5 * (((x - mean) @ factor) ** 2).sum(axis=1)
            for log, mean, factor in zip(self.logs, self.means, self.factors, strict=True)
        )
        return 1 / (1 + np.exp(np.clip(poor - good, -700, 700)))


def quality(docs: DataFrame, labels: DataFrame, shrink: float = 0.1) -> DataFrame:
    """Rows (doc_id, score): the probability that a text is good. ``labels`` (doc_id, quality) teach."""
    schema = docs.select("doc_id").schema.add("x", ArrayType(DoubleType()))
    described = stored(docs.select("doc_id", "text").mapInArrow(_describe, schema), "statistics")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    cells = (
        described.join(known, "doc_id")
        .select("x", "quality")
        .mapInArrow(_moments, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = np.zeros((2, FEATURES + 1, FEATURES + 1))
    sums.reshape(-1)[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    model = Discriminant(sums, shrink)

    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        return pa.array(model.score(x.flatten().to_numpy().reshape(-1, FEATURES)))

    return described.select("doc_id", score("x").alias("score"))
