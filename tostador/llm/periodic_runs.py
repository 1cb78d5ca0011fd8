"""Stretches of texts that repeat themselves: runs of words with a period, and texts without the repeats.

A run is a stretch of words that equals itself moved on by its period, and that no neighbouring word
extends. It counts from ``SHORTEST`` words and ``REPEATS`` periods.

Two suffixes of a text belong to one class for a length when they agree in so many words. The classes are
joined like the trees of Kruskal's algorithm: neighbours in the suffix order are united by decreasing common
prefix, the smaller class into the larger, and every class keeps its positions in order. Positions that
become neighbours in a class at a distance within their common prefix lie in a run with that distance as its
smallest period; the first such pair of a run gives its start and length.

Below a common prefix of ``COMMON`` words no run can reach the wanted length, so the joining stops there,
and only words inside stretches of so many words that occur twice in their text are put in suffix order.

Defined results: a text without words, or null, has no runs and an empty rest; rows without an id, or that
repeat one, are judged one by one; other columns are not read. Texts are always taken whole.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tostador.llm import words as W

SHORTEST, REPEATS = 24, 3
COMMON = min(max(SHORTEST - p, (REPEATS - 1) * p) for p in range(1, SHORTEST))
"""Words that a run's first two periods share at least with what follows one period later."""

RUN = StructType().add("start", "long").add("length", "long").add("period", "long")


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of equal keys in their order, and whether each key occurs again."""
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    return place, count[place] > 1


def repeated_stretches(symbols: np.ndarray, least: int) -> np.ndarray:
    """Marks all places inside stretches of at least ``least`` symbols that occur twice, and perhaps some others."""
    inside = np.zeros(len(symbols) + 1, np.int64)
    at, name, size = np.arange(len(symbols)), np.full(len(symbols) + 1, -1), 1
    place, again = _places(symbols)
    while True:
        at, place = at[again], place[again]
        if 2 * size > least or not len(at):
            break
        name[:] = -1
        name[at] = place
        there = name[np.minimum(at + size, len(symbols))] >= 0  # the second half occurs again as well
        at, place = at[there], place[there]
        place, again = _places(place * np.int64(len(symbols)) + name[at + size])
        size *= 2
    np.add.at(inside, at, 1)
    np.add.at(inside, at + size, -1)
    return np.cumsum(inside[:-1]) > 0


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order; the last symbol must occur only once."""
    count = len(symbols)
    order, rank = np.argsort(symbols, kind="stable"), np.zeros(count, np.int64)
    slots, first, size = np.arange(count), symbols, 0
    while len(slots):
        at = order[slots]
        key = rank[at] * np.int64(count) + rank[at + size] if size else first[at]
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[slots] = at
        opens = np.append(True, key[1:] != key[:-1])
        rank[at] = slots[np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))]
        slots = slots[~(opens & np.append(opens[1:], True))]
        size = 2 * size or 1
    return order


def common_prefixes(symbols: list[int], order: list[int]) -> list[int]:
    """For each suffix in order, how many symbols it shares with the one before it."""
    place = [0] * len(order)
    for k, at in enumerate(order):
        place[at] = k
    out, same = [0] * len(order), 0
    for at, k in enumerate(place):
        if k:
            other = order[k - 1]
            while symbols[at + same] == symbols[other + same]:
                same += 1
            out[k] = same
        same = max(same - 1, 0) if k else 0
    return out


def _joined(edges: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Seeds (start, period, common prefix) found while classes of positions are joined over the edges."""
    home: dict[int, list[int]] = {}
    for same, one, other in edges:
        large, small = home.get(one) or [one], home.get(other) or [other]
        if len(large) < len(small):
            large, small = small, large
        pairs = []
        for k, at in enumerate(small):
            near = bisect_left(large, at)
            if near and (not k or small[k - 1] < large[near - 1]):
                pairs.append((large[near - 1], at))
            if near < len(large) and (k + 1 == len(small) or small[k + 1] > large[near]):
                pairs.append((at, large[near]))
        for low, high in pairs:
            period = high - low
            if same >= (REPEATS - 1) * period and same + period >= SHORTEST:
                yield low, period, same
        if len(small) == 1:
            insort(large, small[0])
        else:
            large += small
            large.sort()
        home[large[0]] = home[large[-1]] = large
        for at in small:
            home[at] = large
        home[one] = home[other] = large


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period. Texts must not share symbols."""
    inside = np.flatnonzero(repeated_stretches(symbols, COMMON))
    if not len(inside):
        return np.zeros((0, 3), np.int64)
    # Each stretch ends with a symbol of its own.
    breaks = np.append(np.flatnonzero(np.diff(inside) > 1) + 1, len(inside))
    own = symbols.max() + 1 + np.arange(len(breaks))
    text, position = np.insert(symbols[inside], breaks, own), np.insert(inside, breaks, -1)
    order = suffix_order(text)
    same = np.array(common_prefixes(text.tolist(), order.tolist()))
    edge = np.flatnonzero(same >= COMMON)
    edge = edge[np.argsort(-same[edge], kind="stable")]
    edges = zip(same[edge].tolist(), position[order[edge - 1]].tolist(), position[order[edge]].tolist(), strict=True)
    seeds = np.array(list(_joined(edges)), np.int64).reshape(-1, 3)
    start, period, common = seeds.T
    whole = (start == 0) | (symbols[start - 1] != symbols[start + period - 1])  # nothing before it belongs to the run
    runs = np.stack([start, common + period, period], axis=1)[whole]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _texts(words: W.Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    starts, sizes = words.starts[kept], (words.ends - words.starts)[kept] + 1
    ends = np.cumsum(sizes)
    data = np.append(words.data, np.uint8(0x20))[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
    data[ends - 1] = 0x20
    first = np.append(0, np.cumsum(kept))[words.first]
    edges = np.append(0, ends)[first]
    last = np.zeros(len(data), bool)
    last[edges[1:][np.diff(edges) > 0] - 1] = True  # no space behind the last word
    offsets = edges - np.append(0, np.cumsum(np.diff(edges) > 0))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[~last]))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in W.text_slices(batch["text"]):
            words = W.split(batch["text"][start:end], fold_case=False)
            row = np.repeat(np.arange(end - start), words.counts())
            _, name = np.unique(words.hashes, return_inverse=True)
            runs = find_runs(row * np.int64(len(name)) + name)
            ends = np.zeros(len(name) + 1, np.int64)
            np.add.at(ends, runs[:, 0] + runs[:, 2], 1)
            np.add.at(ends, runs[:, 0] + runs[:, 1], -1)
            home = row[runs[:, 0]]
            fields = [runs[:, 0] - words.first[home], runs[:, 1], runs[:, 2]]
            offsets = np.searchsorted(home, np.arange(end - start + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"][start:end],
                    "runs": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, RUN.names)),
                    "collapsed": _texts(words, np.cumsum(ends[:-1]) == 0).cast(pa.string()),
                }
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, runs, collapsed) for all documents.

    ``runs`` lists (start, length, period) in words from 0, by start, then period. ``collapsed`` is the text
    without the words that only repeat a run's first period, joined by single spaces.
    """
    schema = docs.select("doc_id").schema.add("runs", ArrayType(RUN)).add("collapsed", "string")
    return docs.select("doc_id", "text").mapInArrow(_judge, schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with most repeats, and SHA-256 of all runs and of the collapsed text.

    The chosen run (start, length, period, exponent_milli) has the greatest length in periods, then the
    smallest start, then the smallest period; without runs its columns are null.
    """
    more = lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
    ).otherwise(best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.reduce("runs", F.lit(None).cast(RUN), more).alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    repeats = F.expr("1000 * best.length div best.period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "best.*", repeats, "runs_sha256", "collapsed_sha256")
