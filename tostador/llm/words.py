"""Words of many texts at once, as 64-bit hashes computed over the column's bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
"""Texts handled at once, unless a single text is longer."""

_BASE = 0x9E3779B97F4A7C15 | 1


def byte_class(*, ascii_words: str) -> np.ndarray:
    """Which bytes belong to words: all beyond ASCII and the given ASCII characters."""
    table = np.zeros(256, bool)
    table[128:] = True
    table[[ord(c) for c in ascii_words]] = True
    return table


NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
"""Everything but the white space of ASCII."""


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BLOCK_MASK = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
"""Keeps the first 0 to 8 bytes of a block."""

LONG_WORD = 128
"""Bytes from which a word is hashed by itself instead of together with the others."""


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a slice of texts: text k has the words first[k] up to first[k + 1]."""

    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column with at most so many bytes, or one row."""
    sizes = np.diff(text_bytes(column)[1])
    start, held = 0, 0
    for k, size in enumerate(sizes.tolist()):
        if k > start and held + size > most:
            yield start, k
            start, held = k, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets; a null text has no bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[rows[0] : rows[-1]], rows - rows[0]


def runs(data: np.ndarray, rows: np.ndarray, inside: np.ndarray, cut: np.ndarray | None = None):
    """Starts and ends of runs of marked bytes; a run also ends with its text and before a cut."""
    opens, edge = inside.copy(), np.zeros(len(data) + 1, bool)
    edge[rows] = True
    if cut is not None:
        edge[:-1] |= cut
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def split(column: pa.Array, classes: np.ndarray = NOT_SPACE, fold_case: bool = True) -> Words:
    """Words (maximal runs of the given bytes) of each text, with A-Z folded to a-z if asked."""
    data, rows = text_bytes(column)
    return hashed(data, rows, *runs(data, rows, classes[data]), fold_case)


def hashed(data: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> Words:
    """Hash the given byte ranges, eight bytes at a time, each mixed with all that came before."""
    import xxhash

    padded = np.concatenate([_LOWER[data] if fold_case else data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix(sizes.astype(np.uint64) * np.uint64(_BASE))
    live, done = np.flatnonzero(sizes <= LONG_WORD), 0
    at, left = starts[live], sizes[live]
    while len(live):
        block = blocks[at + done] & _BLOCK_MASK[np.minimum(left - done, 8)]
        hashes[live] = mix(hashes[live] ^ block)
        done += 8
        more = left > done
        live, at, left = live[more], at[more], left[more]
    for k in np.flatnonzero(sizes > LONG_WORD).tolist():
        hashes[k] = xxhash.xxh3_64_intdigest(padded[starts[k] : ends[k]].data)
    return Words(data, rows, starts, ends, np.searchsorted(starts, rows), hashes)


def shingles(words: Words, n: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words, and where each text's runs begin.

    A text with fewer words has its whole sequence as one run, or none if whole_if_short is off.
    """
    h, counts = words.hashes, words.counts()
    made = np.maximum(counts - n + 1, (counts > 0) * whole_if_short)
    first = np.concatenate([[0], np.cumsum(made)])
    row = np.repeat(np.arange(len(made)), made)
    at = words.first[row] + np.arange(first[-1]) - first[row]
    left = np.minimum(words.first[row + 1] - at, n)
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        there = left > k
        term = h[np.minimum(at + k, max(len(h) - 1, 0))] if len(h) else out
        out = np.where(there, (out + term) * np.uint64(_BASE), out)
    return mix(out + left.astype(np.uint64)), first


class Memory:
    """Remembers a row of numbers for each distinct word a worker has met.

    ``learn`` gets the bytes of new words, folded as they were hashed, and returns their rows. After
    so many distinct words the memory starts anew, so it stays bounded.
    """

    def __init__(self, learn, most: int = 1_000_000):
        self.learn, self.most = learn, most
        self.known, self.values = np.zeros(0, np.uint64), None

    def rows(self, words: Words, fold_case: bool = True) -> np.ndarray:
        """For each word of a slice its row."""
        hashes, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > self.most:
            self.known, self.values = np.zeros(0, np.uint64), None
        found = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        there = found < len(self.known)
        new[there] = self.known[found[there]] != hashes[there]
        if new.any() or self.values is None:
            made = self.learn(word_bytes(words, at[new], fold_case))
            self.values = made if self.values is None else np.insert(self.values, found[new], made, axis=0)
            self.known = np.insert(self.known, found[new], hashes[new])
            found = np.searchsorted(self.known, hashes)
        return self.values[found][back]


_kept: dict[str, Memory] = {}


def kept_memory(key: str, learn) -> Memory:
    """The memory that a Python worker keeps from task to task for one model; it holds one at a time."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = Memory(learn)
    return _kept[key]


def forget_models() -> None:
    """Free the memory that earlier stages left in this worker."""
    _kept.clear()


def word_bytes(words: Words, which: np.ndarray, fold_case: bool = True) -> list[bytes]:
    data = words.data.tobytes()
    data = data.lower() if fold_case else data
    return [data[a:b] for a, b in zip(words.starts[which].tolist(), words.ends[which].tolist(), strict=True)]


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows first[k] up to first[k + 1] for each k."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]
