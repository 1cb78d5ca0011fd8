"""Packing of tokenised documents into training sequences of a fixed length.

Documents are encoded, closed with an end id and cut into pieces only where they are longer than a
sequence. Tasks then pack groups of pieces: each piece, longest first, goes where least room is left.
A local search goes on from there. It takes the emptiest sequence and moves a piece of it into
another, exchanges one piece for a shorter one, or two for one, whenever that raises the sum of
squared fills, until the sequence is empty or no exchange is left.

Defined results: a null or empty text is one end id; rows without an id, or that repeat one, are
packed like all others. Extra columns of the pieces are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tostador.llm import words as W
from tostador.llm.tokens import encoder

GROUP = 20_000
"""Pieces packed together in memory."""


def pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids); ids are little-endian unsigned 32-bit integers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in W.text_slices(batch["text"]):
                ids, first = encoder(tokenizer).encode(batch["text"][start:end], end_id)
                counts = -(-np.diff(first) // length)
                row = np.repeat(np.arange(len(counts)), counts)
                piece = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
                begin = first[row] + piece * length
                stop = np.minimum(begin + length, first[row + 1])
                edges = np.append(begin, first[-1]) * 4
                held = pa.py_buffer(ids.astype("<u4").tobytes())
                offsets = pa.py_buffer(edges.astype(np.int32).tobytes())
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][start:end].take(pa.array(row)),
                        "piece": piece.astype(np.int32),
                        "start": piece * length,
                        "length": stop - begin,
                        "ids": pa.Array.from_buffers(pa.binary(), len(row), [None, offsets, held]),
                    }
                )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Bins of item numbers; each item, longest first, goes into the fullest bin that holds it."""
    bins: list[list[int]] = []
    open_bins: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            k = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, k = size, len(bins)
            bins.append([])
        bins[k].append(item)
        if left := room - need:
            open_bins.setdefault(left, []).append(k)
            rooms |= 1 << left
    return bins


def exchange(bins: list[list[int]], lengths: np.ndarray, size: int) -> list[list[int]]:
    """Empty bins by moves and exchanges with other underfull bins; returns the bins that are left."""
    fill = np.array([int(lengths[b].sum()) for b in bins])
    least = -(-int(fill.sum()) // size)
    under = np.flatnonzero(fill < size)
    items = np.array([i for k in under for i in bins[k]], np.int64)
    home = np.zeros(len(lengths), np.int64)
    for k in under:
        home[bins[k]] = k
    left = len(bins)
    for source in under[np.argsort(fill[under], kind="stable")].tolist():
        if left <= least:
            break
        while fill[source]:
            own = np.flatnonzero(home[items] == source)
            other = np.flatnonzero((home[items] != source) & (fill[home[items]] >= fill[source]))
            room = size - fill[home[items[other]]]
            # Pieces of one length are alike: of the others the one with most room beside it counts, of
            # the own ones two do. So there are never more than a few dozen lengths to pair.
            roomiest = np.full(size + 1, -1)
            by_room = np.argsort(room, kind="stable")
            roomiest[lengths[items[other[by_room]]]] = by_room
            sizes = np.flatnonzero(roomiest >= 0)
            other, room = other[roomiest[sizes]], room[roomiest[sizes]]
            mine: dict[int, list[int]] = {}
            for k in own.tolist():
                mine.setdefault(int(lengths[items[k]]), []).append(k)
            ways = {a: [x[0]] for a, x in mine.items()}
            for a, x in mine.items():
                for b, y in mine.items():
                    if a < b or a == b and len(x) > 1:
                        ways.setdefault(a + b, [x[0], y[0] if a < b else x[1]])
            best = (0, [], -1, -1)
            for amount, moved in ways.items():
                if len(moved) == 1 and len(room) and amount <= room.max() and amount > best[0]:
                    best = (amount, moved, -1, int(home[items[other[np.argmax(room)]]]))
                gain = amount - sizes
                gain[gain > room] = 0
                if len(gain) and gain.max() > best[0]:
                    at = int(np.argmax(gain))
                    best = (int(gain[at]), moved, int(other[at]), int(home[items[other[at]]]))
            gain, moved, back, target = best
            if not gain:
                break
            home[items[moved]] = target
            if back >= 0:
                home[items[back]] = source
            fill[source] -= gain
            fill[target] += gain
        left -= not fill[source]
    out = [b for k, b in enumerate(bins) if fill[k] == size and k not in set(under.tolist())] if len(under) else bins
    if len(under):
        by_home: dict[int, list[int]] = {}
        for item in items.tolist():
            by_home.setdefault(int(home[item]), []).append(item)
        out += by_home.values()
    return out


def pack(parts: DataFrame, size: int = 2048) -> DataFrame:
    """Pieces with the sequence each is placed in and its offset there.

    ``parts`` needs the columns doc_id, piece and length. Sequence numbers are distinct, not dense.
    """
    schema = parts.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 36
        for table in _groups(batches):
            lengths = table["length"].to_numpy()
            bins = exchange(best_fit(lengths, size), lengths, size)
            order = np.concatenate([np.array(b, np.int64) for b in bins])
            bin_sizes = [len(b) for b in bins]
            ends = np.cumsum(lengths[order])
            first = np.repeat(np.cumsum(bin_sizes) - bin_sizes, bin_sizes)
            offset = ends - lengths[order] - (ends - lengths[order])[first]
            out = table.take(pa.array(order))
            out = out.append_column("sequence_id", pa.array(number + np.repeat(np.arange(len(bins)), bin_sizes)))
            yield from out.append_column("offset", pa.array(offset)).to_batches()
            number += len(bins)

    rows = parts.drop("sequence_id", "offset")
    return rows.repartition(F.xxhash64("doc_id", "piece", "length")).mapInArrow(place, schema)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, GROUP):
            held.append(batch.slice(start, GROUP))
            if sum(b.num_rows for b in held) >= GROUP:
                yield pa.Table.from_batches(held)
                held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)
