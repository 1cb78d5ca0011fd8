"""Toxicity of texts from two Kneser-Ney language models that share their backoff.

Both models spell words byte by byte, so inflected and compounded insults count like their stems.
Their highest order has counts of its own for toxic and for ordinary texts. An expression that one
of them has not seen gets its probability from the shared lower orders: continuation counts (how
many distinct bytes come before it) over the words of all documents. Ordinary texts have far more
labels, so their model also knows more rare words; a word therefore only counts as far as the toxic
model is ahead by more than a margin. The comparison is divided by the number of words, and a
logistic curve over its square root gives the probability.

The highest order is learnt from at most ``per_class`` labelled documents of each class; one in four
of each class, and at least one of two, is kept apart to fit the curve.

Defined results: a text without words, or null, gets the score of an even comparison. Labels that are
null or belong to no document are not used; without labels of both classes every score is next to 0.
With a single label of a class no curve can be fitted, and every score is the share of toxic labels.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tostador.llm import words as W
from tostador.llm.storage import stored

CONTEXT = 8
"""Bytes before the predicted one at the highest order."""

DISCOUNT = 2.0
"""Taken off each count of the highest order, so what was seen once or twice is left to the backoff."""

MARGIN = 3.5
"""Log-likelihood ratio up to which a word counts as ordinary in either model."""

LETTERS = W.byte_class(ascii_words="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
_CONTEXTS, _BYTES, _LEFT = 1 << 12, 64, 32
"""Cells of the shared table: two bytes of context, the next byte, and the byte before."""


class Spelling:
    """The bytes of a list of words, each closed by a zero byte, with hashes of their contexts."""

    def __init__(self, words: list[bytes]):
        self.data = np.frombuffer(b"".join(w + b"\0" for w in words), np.uint8)
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        self.word = np.repeat(np.arange(len(words)), sizes)
        self.first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.at = np.arange(len(self.data)) - self.first[self.word]

    def before(self, k: int) -> np.ndarray:
        """The byte k places before each; 1 before a word begins."""
        moved = np.ones(len(self.data), np.uint8)
        moved[k:] = self.data[: len(self.data) - k] if k else self.data
        return np.where(self.at >= k, moved, 1).astype(np.uint8)

    def context(self, size: int) -> np.ndarray:
        h = np.zeros(len(self.data), np.uint64)
        for k in range(size, 0, -1):
            h = (h + self.before(k)) * np.uint64(0x9E3779B97F4A7C15) ^ (h >> np.uint64(29))
        return W.mix(h)

    def event(self, context: np.ndarray) -> np.ndarray:
        return W.mix(context + self.data * np.uint64(0xD1B54A32D192ED03))

    def shared_cell(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pair = W.mix(self.before(1).astype(np.uint64) * np.uint64(257) + self.before(2))
        return (pair >> np.uint64(52)).astype(np.int64), self.data % _BYTES, self.before(3) % _LEFT


def _seen_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (cell, left): bytes that come before a spelling, once for each task that has them."""
    seen = np.zeros((_CONTEXTS * _BYTES, _LEFT), bool)

    def learn(words: list[bytes]) -> np.ndarray:
        context, byte, left = Spelling(words).shared_cell()
        seen[context * _BYTES + byte, left] = True
        return np.zeros((len(words), 0))

    memory = W.Memory(learn)
    for batch in batches:
        for start, end in W.text_slices(batch["text"]):
            memory.rows(W.split(batch["text"][start:end], LETTERS))
    cell, left = np.nonzero(seen)
    yield pa.RecordBatch.from_pydict({"cell": cell.astype(np.int32), "left": left.astype(np.int32)})


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (toxic, word, n) of the labelled texts."""
    for batch in batches:
        for start, end in W.text_slices(batch["text"]):
            words = W.split(batch["text"][start:end], LETTERS)
            toxic = np.repeat(batch["toxic"][start:end].to_numpy(zero_copy_only=False), words.counts())
            for side in (0, 1):
                hashes = np.where(toxic == side)[0]
                _, at, n = np.unique(words.hashes[hashes], return_index=True, return_counts=True)
                texts = W.word_bytes(words, hashes[at])
                yield pa.RecordBatch.from_pydict(
                    {"toxic": np.full(len(n), side, np.int32), "word": pa.array(texts, pa.binary()), "n": n}
                )


def _spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (context, event, cell, n0, n1) of counted words: their bytes after up to CONTEXT others."""
    for batch in batches:
        text = Spelling(batch["word"].to_pylist())
        context = text.context(CONTEXT)
        event, first, place = np.unique(text.event(context), return_index=True, return_inverse=True)
        pair, byte, _ = text.shared_cell()
        row = {"context": context[first].view(np.int64), "event": event.view(np.int64)}
        row["cell"] = (pair * _BYTES + byte)[first].astype(np.int32)
        for name in ("n0", "n1"):
            uses = batch[name].to_numpy()[text.word]
            row[name] = np.bincount(place, uses, len(event)).astype(np.int64)
        yield pa.RecordBatch.from_pydict(row)


def shared_chances(kinds: np.ndarray) -> np.ndarray:
    """Backoff probability of each byte after two others, from continuation counts (contexts by bytes)."""
    spread = np.maximum(kinds.sum(axis=1, keepdims=True), 1)
    alone = (kinds.sum(axis=0) + 1) / (kinds.sum() + _BYTES)
    rest = np.where(kinds.any(axis=1, keepdims=True), DISCOUNT * (kinds > 0).sum(axis=1, keepdims=True) / spread, 1)
    return np.maximum(kinds - DISCOUNT, 0) / spread + rest * alone


def log_ratios(words: DataFrame, shared: np.ndarray) -> DataFrame:
    """Rows (context, event, seen, unseen) from counted words (word, n0, n1).

    ``seen`` is how far the toxic model is ahead where either model knows the event; ``unseen`` is
    what its context adds for bytes that neither has seen there.
    """
    chances = shared.reshape(-1)

    @F.arrow_udf("double")
    def backoff(cell: pa.Array) -> pa.Array:
        return pa.array(chances[cell.to_numpy()])

    events = (
        words.mapInArrow(_spellings, "context bigint, event bigint, cell int, n0 bigint, n1 bigint")
        .groupBy("context", "event")
        .agg(F.min("cell").alias("cell"), F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        .withColumn("lower", backoff("cell"))
    )
    home = Window.partitionBy("context")  # at most one row for each byte value
    seen = unseen = F.lit(0.0)
    for side, sign in (("n1", 1), ("n0", -1)):
        total, followers = F.sum(side).over(home), F.count_if(F.col(side) > 0).over(home)
        left = F.when(total > 0, F.least(DISCOUNT * followers / total, F.lit(1.0))).otherwise(1.0)
        own = F.greatest(F.col(side) - DISCOUNT, F.lit(0.0)) / F.greatest(total, F.lit(1))
        seen += sign * F.log(own + left * F.col("lower"))
        unseen += sign * F.log(left)
    return events.select("context", "event", seen.cast("float").alias("seen"), unseen.cast("float").alias("unseen"))


def _by_hash(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in ascending order, with their values."""
    keys, values = (column.to_numpy() for column in rows.toArrow().columns)
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    return keys[order], values[order]


class Model:
    """How far the toxic model is ahead of the ordinary one for single words."""

    def __init__(self, ratios: DataFrame):
        self.events, self.seen = _by_hash(ratios.select("event", "seen"))
        self.contexts, self.unseen = _by_hash(ratios.groupBy("context").agg(F.min("unseen")))

    def leads(self, words: list[bytes]) -> np.ndarray:
        text = Spelling(words)
        context = text.context(CONTEXT)
        out = _looked_up(self.contexts, self.unseen, context, 0.0)
        out = _looked_up(self.events, self.seen, text.event(context), out)
        return np.maximum(W.sums(out, text.first) - MARGIN, 0)[:, None]


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return np.where(keys[at] == wanted, values[at], other) if len(keys) else np.zeros(len(wanted)) + other


def _compare(texts: pa.Array, memory: W.Memory) -> np.ndarray:
    """Square root of the toxic model's lead per word of each text."""
    out = []
    for start, end in W.text_slices(texts):
        words = W.split(texts[start:end], LETTERS)
        lead = W.sums(memory.rows(words)[:, 0], words.first) / np.maximum(words.counts(), 1)
        out.append(np.sqrt(np.maximum(lead, 0)))
    return np.concatenate(out) if out else np.zeros(0)


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Slope and offset of a logistic curve, lightly regularised, by Newton steps."""
    inputs, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
        slope = inputs.T @ (weight * (p - y)) + 1e-3 * w
        bend = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        w -= np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return w


def toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 8000) -> DataFrame:
    """All columns of docs in a struct ``doc``, and ``score``: the probability that a text is toxic."""
    return docs.select(F.struct("*").alias("doc"), toxicity_score(docs, labels, per_class)("text").alias("score"))


def toxicity_score(docs: DataFrame, labels: DataFrame, per_class: int = 8000) -> Callable[[str], Column]:
    """A function for columns of texts that gives the probability that each is toxic.

    ``labels`` (doc_id, toxic) are the labels of ``docs`` that may be learnt from.
    """
    session = docs.sparkSession
    there = docs.select(F.col("doc_id").alias("id"))
    known = labels.where("toxic in (0, 1)").select(
        F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("draw")
    )
    known = stored(known.join(there, "id", "left_semi"), "labels")
    shares = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    sample = known.withColumn("apart", F.lit(False)).where("false")
    for side in shares:
        drawn = known.where(F.col("toxic") == side).orderBy("draw", "id").limit(per_class)
        # The limit leaves one sorted partition, so the ids count its rows from 0.
        sample = sample.unionByName(drawn.withColumn("apart", F.monotonically_increasing_id() % 4 == 1))
    sample = stored(sample, "sample")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(sample), "id")
    counts = (
        texts.where("not apart")
        .select("text", "toxic")
        .mapInArrow(_word_counts, "toxic int, word binary, n bigint")
        .groupBy("word")
        .agg(*(F.sum(F.when(F.col("toxic") == side, F.col("n")).otherwise(0)).alias(f"n{side}") for side in (0, 1)))
    )
    seen = docs.select("text").mapInArrow(_seen_spellings, "cell int, left int").distinct().groupBy("cell").count().toArrow()
    kinds = np.zeros(_CONTEXTS * _BYTES)
    kinds[seen["cell"].to_numpy()] = seen["count"].to_numpy()
    ratios = stored(log_ratios(counts, shared_chances(kinds.reshape(_CONTEXTS, _BYTES))), "spellings")
    model = session.sparkContext.broadcast(Model(ratios))
    key = uuid.uuid4().hex

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = W.kept_memory(key, model.value.leads)
        for batch in batches:
            lead = _compare(batch["text"], memory)
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "lead": lead})

    held = texts.where("apart").select("text", "toxic").mapInArrow(compare, "toxic int, lead double").toArrow()
    toxic, lead = held["toxic"].to_numpy(), held["lead"].to_numpy()
    if len(shares) < 2:
        curve = np.array([0.0, -np.inf])
    elif len(set(toxic.tolist())) < 2:
        curve = np.array([0.0, np.log(shares[1] / shares[0])])
    else:
        taken = {side: max(1, int((toxic == side).sum())) for side in (0, 1)}
        curve = fit_curve(lead, toxic, np.array([shares[t] / taken[t] for t in toxic.tolist()]) * len(toxic) / sum(shares.values()))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = W.kept_memory(key, model.value.leads)
        for texts in batches:
            line = curve[0] * _compare(texts, memory) + curve[1]
            yield pa.array(1 / (1 + np.exp(-np.clip(line, -700, 700))))

    return score
