"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Components become integers, so every result is exact and the same on any number of machines. A codebook
holds up to 256 entries for each part. It starts with the vectors of the smallest ids and is refined in
rounds: all parts are assigned to their nearest entries, then each entry moves to the mean of its parts.

The nearest entry is found with bitmasks. The entries' coordinates are sorted in each dimension, and each
place in that order has a mask of all entries before it. Two masks give the entries within a radius of a
coordinate, and the AND over all dimensions those within a cube around the part. A first, small radius
gives a near entry; its distance is the second radius, whose cube holds every entry that may be nearer.

Defined results: a vector that is null or empty, or that has a null or non-finite component, is left out,
as is one whose length differs from that of the first seed. Components beyond +-``LARGEST`` count as that
value. Vectors without an id are coded but seed nothing; rows that repeat an id are coded one by one. Where
the length is no multiple of the number of parts, the first parts are one component longer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tostador.llm.storage import stored

ENTRIES = 256
"""Entries of a codebook, so that a number takes one byte."""

SCALE = 1024
LARGEST = 1 << 18
BLOCK = 1024
"""Vectors compared at once."""


def whole_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a column of lists of equal length that can be coded, and their components as integers."""
    kept = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    flat = column.drop_null().flatten()
    values = flat.to_numpy(zero_copy_only=False).astype(np.float64)  # nulls become NaN
    values = values.reshape(len(kept), len(values) // max(len(kept), 1))
    sound = np.isfinite(values).all(axis=1)
    return kept[sound], np.floor(np.clip(values[sound], -LARGEST, LARGEST) * SCALE).astype(np.int64)


class Slices:
    """One part's codebook, sorted in every dimension, with the mask of the entries up to each place."""

    def __init__(self, entries: np.ndarray):
        self.entries, (count, size) = entries, entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.ascontiguousarray(np.take_along_axis(entries, order, axis=0).T)
        self.masks = np.zeros((size, count + 1, ENTRIES // 64), np.uint64)
        for j in range(size):
            bits = np.zeros((count, ENTRIES // 64), np.uint64)
            bits[np.arange(count), order[:, j] // 64] = np.uint64(1) << (order[:, j] % 64).astype(np.uint64)
            self.masks[j, 1:] = np.bitwise_or.accumulate(bits, axis=0)
        apart = entries - np.roll(entries, 1, axis=0)
        self.radius = 1 + int(1.4 * np.sqrt((apart.astype(np.float64) ** 2).mean())) if size else 1
        """Radius of the first cube: somewhat over the usual difference of two entries in one dimension."""

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Which entries lie within a radius in every dimension (parts by entries)."""
        found = np.repeat(self.masks[:1, -1], len(parts), axis=0) if len(self.masks) else None
        if found is None:
            return np.ones((len(parts), len(self.entries)), bool)
        for j, (places, masks) in enumerate(zip(self.sorted, self.masks, strict=True)):
            low = np.searchsorted(places, parts[:, j] - radius)
            high = np.searchsorted(places, parts[:, j] + radius, side="right")
            found &= masks[high] ^ masks[low]
        bits = np.unpackbits(found.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return bits[:, : len(self.entries)].astype(bool)

    def nearest_of(self, parts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest allowed entry, the first of several, and its squared distance; -1 if none is allowed."""
        far = np.full(allowed.shape, np.iinfo(np.int64).max)
        row, entry = np.nonzero(allowed)
        apart = parts[row] - self.entries[entry]
        far[row, entry] = np.einsum("ij,ij->i", apart, apart)
        best = far.argmin(axis=1)
        return np.where(allowed.any(axis=1), best, -1), far[np.arange(len(parts)), best]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each part's nearest entry; ties go to the smaller number."""
        entry = np.full(len(parts), -1)
        distance = np.zeros(len(parts), np.int64)
        open_, radius = np.arange(len(parts)), self.radius
        while len(open_):
            entry[open_], distance[open_] = self.nearest_of(parts[open_], self.within(parts[open_], np.int64(radius)))
            open_, radius = open_[entry[open_] < 0], radius * 2
        reach = np.floor(np.sqrt(distance.astype(np.float64))).astype(np.int64) + 1
        return self.nearest_of(parts, self.within(parts, reach))


def _assign(books: list[Slices], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances of all vectors, each vectors by parts."""
    entry = np.zeros((len(vectors), len(books)), np.int64)
    distance = np.zeros_like(entry)
    for start in range(0, len(vectors), BLOCK):
        rows = slice(start, start + BLOCK)
        for k, part in enumerate(np.array_split(vectors[rows], len(books), axis=1)):
            entry[rows, k], distance[rows, k] = books[k].nearest(part)
    return entry, distance


def _sums(sent):
    """A function that adds up, for each entry, the parts of a task's vectors that are nearest to it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = sent.value
        counts = [np.zeros(len(b.entries), np.int64) for b in books]
        totals = [np.zeros(b.entries.shape, np.int64) for b in books]
        for batch in batches:
            _, vectors = whole_numbers(batch["vector"])
            entry, _ = _assign(books, vectors)
            for k, part in enumerate(np.array_split(vectors, len(books), axis=1)):
                np.add.at(totals[k], entry[:, k], part)
                counts[k] += np.bincount(entry[:, k], minlength=len(counts[k]))
        for k, (n, total) in enumerate(zip(counts, totals, strict=True)):
            used = np.flatnonzero(n)
            row = {"part": np.full(len(used), k, np.int32), "entry": used.astype(np.int32), "n": n[used]}
            yield pa.RecordBatch.from_pydict(row | {"total": pa.array(list(total[used]), pa.list_(pa.int64()))})

    return add


def _seeds(vectors: DataFrame) -> DataFrame:
    """Vectors with an id and only finite components, by id."""
    unsound = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("id").isNotNull() & ~unsound).orderBy("id", "vector")


def codebooks(vectors: DataFrame, parts: int = 4, rounds: int = 4) -> list[np.ndarray]:
    """Integer codebooks, one for each part, learnt from all rows (id, vector) of equal length."""
    seeds = _seeds(vectors).limit(ENTRIES).select("vector").toArrow()
    _, first = whole_numbers(seeds["vector"].combine_chunks())
    books = np.array_split(first, parts, axis=1)
    for _ in range(rounds):
        sent = vectors.sparkSession.sparkContext.broadcast([Slices(b) for b in books])
        longest = max(b.shape[1] for b in books)
        moved = (
            vectors.select("vector")
            .mapInArrow(_sums(sent), "part int, entry int, n bigint, total array<bigint>")
            .groupBy("part", "entry")
            .agg(F.sum("n").alias("n"), *(F.sum(F.get("total", F.lit(j))).alias(f"c{j}") for j in range(longest)))
            .toArrow()
        )
        books = [b.copy() for b in books]
        for row in moved.to_pylist():
            size = books[row["part"]].shape[1]
            books[row["part"]][row["entry"]] = [row[f"c{j}"] // row["n"] for j in range(size)]
        sent.destroy()
    return books


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal text, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def vector_codes(vectors: DataFrame, id_column: str, vector: str, label: str, parts: int = 4, rounds: int = 4) -> DataFrame:
    """Rows (id_column, code, error, label_error, codebooks_sha256) for every vector that can be coded.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance to the coded
    vector, and ``label_error`` the sum of the errors of all vectors with the same label.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    rows = rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0))
    seed = _seeds(rows).select(F.size("vector").alias("n")).first()
    names = {"id": id_column}
    schema = rows.select("id").schema.add("code", "string").add("error", "long")
    if seed is None:
        none = rows.where("false").select("id", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"))
        return none.select("*", F.col("error").alias("label_error"), F.lit("").alias("codebooks_sha256")).withColumnsRenamed(names)
    rows = rows.where(F.size("vector") == seed.n)
    books = codebooks(rows, parts, rounds)
    sent = rows.sparkSession.sparkContext.broadcast([Slices(b) for b in books])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = whole_numbers(batch["vector"])
            entry, distance = _assign(sent.value, values)
            texts = [bytes(e).hex() for e in entry.astype(np.uint8)]
            columns = {"id": batch["id"].take(pa.array(kept)), "code": pa.array(texts, pa.string())}
            columns |= {"error": distance.sum(axis=1), "label": batch["label"].take(pa.array(kept))}
            yield pa.RecordBatch.from_pydict(columns)

    coded = stored(rows.mapInArrow(code, schema.add(rows.schema["label"])), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (
        coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
        .select("id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
        .withColumnsRenamed(names)
    )
