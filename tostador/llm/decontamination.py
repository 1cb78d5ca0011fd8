"""Passages of benchmark items in training texts, edited copies included.

Runs of ``SEED`` words of the items are seeds. Those that few items share are all kept. Of the others, such as
the stock phrases of multiple-choice questions, an item keeps the rarest in each stretch of ``STRETCH`` seeds, so
it never loses all of them, and how often the texts repeat a seed plays no part. A text that has nothing of an
item but such a phrase is not matched to it.

A bit table of the seeds tells a task which places of its texts may hold one. Only the words around such places
travel on: they are joined to the items by seed, and each pair is aligned (Smith-Waterman, linear gaps). The
score is the alignment's share of a perfect one. Neither a task nor the driver ever holds all items.

An item counts from the wanted score; below ``SHORTEST`` words a text must hold more of it (``SHORT_SHARE``), and
below ``WHOLE`` words all of it.

Defined results: items without words, or null, match nothing, as do empty or null texts; rows that repeat an id
are judged one by one; texts of any length are searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tostador.llm import words as W
from tostador.llm.storage import added_up, stored, table_rows

SEED, STRETCH = 3, 8
FEW = 8
"""Items up to which a seed is kept wherever it stands."""

SHORTEST, SHORT_SHARE = 8, 0.7
WHOLE = 5

MARKS, MOST_SLOTS = 3, 1 << 24
"""Marks of a seed in the bit table, and its largest size. Beyond a million seeds more places travel on in vain."""

MATCH, MISS, GAP = 2, 1, 1
_START = 32
LETTERS = W.byte_class(ascii_words="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, np.ndarray]:
    """Best local alignment's share of a perfect score, and the best one that ends before each text word.

    The latter are numbers with the score above ``_START`` bits and the first text word below them.
    """
    one, places = 1 << _START, np.arange(len(text) + 1)
    steps = GAP * one * places
    row, best = places, places
    for word in item:
        reached = np.maximum(row - GAP * one, places)
        reached[1:] = np.maximum(reached[1:], row[:-1] + np.where(text == word, MATCH * one, -MISS * one))
        row = np.maximum.accumulate(reached + steps) - steps
        best = np.maximum(best, row)
    return int(best.max() >> _START) / (MATCH * len(item)), best


def _passages(item: np.ndarray, part: np.ndarray, least: float) -> Iterator[tuple[float, int, int]]:
    """Passages (score, start, end) of an item that do not overlap, best first."""
    if len(item) < SHORTEST:
        least = max(least, SHORT_SHARE if len(item) >= WHOLE else 1.0)
    if np.isin(item, part).sum() < least * len(item):  # each match needs a word of the item
        return
    share, best = align(item, part)
    if share < least:
        return
    scores, starts = (best >> _START) / (MATCH * len(item)), best & ((1 << _START) - 1)
    ends, taken = np.flatnonzero(scores >= least), np.zeros(len(part), bool)
    for end in ends[np.argsort(-scores[ends], kind="stable")].tolist():
        if not taken[starts[end] : end].any():
            taken[starts[end] : end] = True
            yield float(scores[end]), int(starts[end]), end


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (item_id, words, grams): hashes of an item's words and of its seeds in order."""
    for batch in batches:
        for start, end in W.text_slices(batch["text"]):
            words = W.split(batch["text"][start:end], LETTERS)
            grams, first = W.shingles(words, SEED)
            columns = [batch["item_id"][start:end], _lists(words.hashes, words.first), _lists(grams, first)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "words", "grams"])


def _seeds(items: DataFrame) -> DataFrame:
    """Rows (gram, item, at) of the seeds that are kept."""
    grams = items.select("item", F.posexplode("grams").alias("at", "gram"))
    shared = grams.groupBy("gram").agg(F.count_distinct("item").alias("items"))
    ranked = grams.join(shared, "gram")
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, STRETCH - 1)
    rarest = ranked.select("item", F.min(F.struct("items", "gram", "at")).over(ahead).alias("one"))
    rarest = rarest.select("item", "one.gram", "one.at")
    few = ranked.where(F.col("items") <= FEW).select("item", "gram", "at")
    return stored(few.unionByName(rarest).distinct(), "seeds")


def _slot(grams: np.ndarray, mark: int, slots: int) -> np.ndarray:
    """The place of each seed's first, second or third mark in the bit table."""
    return (W.mix(grams + np.uint64(2 * mark + 1)) % np.uint64(slots)).astype(np.int64)


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the seeds with at least 16 slots for each, up to the largest size."""
    slots = min(MOST_SLOTS, 1 << max(20, (16 * seeds.count()).bit_length()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(slots, bool)
        for batch in batches:
            for k in range(MARKS):
                marks[_slot(batch["gram"].to_numpy().view(np.uint64), k, slots)] = True
        yield from table_rows(marks)

    return added_up(seeds.select("gram").mapInArrow(mark, "part int, cells binary"), (slots,)) > 0


def _possible(grams: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Places in grams that may hold a seed."""
    found = np.arange(len(grams))
    for k in range(MARKS):
        found = found[table[_slot(grams[found], k, len(table))]]
    return found


def _regions(sent, reach: int):
    """A function that finds the stretches of texts around places that may hold a seed."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in W.text_slices(batch["text"]):
                words = W.split(batch["text"][start:end], LETTERS)
                grams, first = W.shingles(words, SEED)
                hit = _possible(grams, sent.value)
                if not len(hit):
                    continue
                text = np.searchsorted(first, hit, side="right") - 1
                place = hit - first[text]
                new = np.append(True, (np.diff(text) != 0) | (np.diff(place) > 2 * reach + SEED))
                opens, closes = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(hit))
                home = text[opens]
                low = np.maximum(place[opens] - reach, 0)
                high = np.minimum(place[closes - 1] + SEED + reach, words.counts()[home])
                edges = np.append(0, np.cumsum(high - low))
                source = np.repeat(words.first[home] + low - edges[:-1], high - low) + np.arange(edges[-1])
                hits = pa.StructArray.from_arrays(
                    [grams[hit].view(np.int64), place - np.repeat(low, closes - opens)], ["gram", "place"]
                )
                row = pa.array(home + start)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].take(row),
                        "row": batch["row"].take(row),
                        "low": low,
                        "words": _lists(words.hashes[source], edges),
                        "hits": pa.ListArray.from_arrays(np.append(opens, len(hit)).astype(np.int32), hits),
                    }
                )

    return find


def _align_pairs(least: float):
    """A function that finds the passages of an item in the words of a region."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            columns = (batch[c] for c in ("item_words", "words", "begins", "low"))
            for k, (item, words, begins, low) in enumerate(zip(*columns, strict=True)):
                item, words = (x.values.to_numpy() for x in (item, words))
                begins, slack = np.sort(begins.values.to_numpy()), 2 + len(item) // 4
                # Places whose surroundings touch are searched together, so no passage is reported twice.
                parts = np.split(begins, np.flatnonzero(np.diff(begins) > len(item) + 2 * slack) + 1)
                for part in parts:
                    start = max(0, int(part[0]) - slack)
                    own = words[start : int(part[-1]) + len(item) + slack]
                    for score, one, end in _passages(item, own, least):
                        found.append((k, score, low.as_py() + start + one, low.as_py() + start + end - 1))
            if found:
                at, score, first, last = zip(*found, strict=True)
                ids = [batch[c].take(pa.array(at)) for c in ("doc_id", "row", "item_id")]
                names = ["doc_id", "row", "item_id", "score", "first_word", "last_word"]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(score), pa.array(first), pa.array(last)], names)

    return judge


def _row_key() -> Column:
    """Tells rows apart that differ in id or text."""
    return F.xxhash64("doc_id", "text")


def _matches(docs: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """Rows (doc_id, row, item_id, score, first_word, last_word)."""
    longs = ArrayType(LongType())
    schema = StructType([items.schema["item_id"]]).add("words", longs).add("grams", longs)
    read = items.where("text is not null").select("item_id", "text").mapInArrow(_item_words, schema)
    items = stored(read.where(F.size("words") > 0).select(F.monotonically_increasing_id().alias("item"), "*"), "items")
    seeds = _seeds(items)
    size = items.agg(F.max(F.size("words"))).first()[0] or 0
    sent = docs.sparkSession.sparkContext.broadcast(_bit_table(seeds))
    schema = docs.select("doc_id").schema.add("row", "long").add("low", "long").add("words", longs)
    schema = schema.add("hits", ArrayType(StructType().add("gram", "long").add("place", "long")))
    texts = docs.select("doc_id", "text", _row_key().alias("row"))
    regions = texts.mapInArrow(_regions(sent, size + 2 + size // 4), schema)
    regions = stored(regions.select(F.monotonically_increasing_id().alias("region"), "*"), "regions")
    pairs = (
        regions.select("region", F.inline("hits"))
        .join(seeds, "gram")
        .groupBy("region", "item")
        .agg(F.collect_set(F.col("place") - F.col("at")).alias("begins"))
        .join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")
        .join(regions.drop("hits"), "region")
        .select("doc_id", "row", "item_id", "item_words", "words", "begins", "low")
    )
    schema = pairs.select("doc_id", "row", "item_id").schema.add("score", "double")
    return pairs.mapInArrow(_align_pairs(least), schema.add("first_word", "long").add("last_word", "long"))


def benchmark_matches(docs: DataFrame, items: DataFrame, least: float = 0.4) -> DataFrame:
    """Rows (doc_id, item_id, score, first_word, last_word) for each passage of an item in a text."""
    return _matches(docs, items, least).drop("row")


def without_benchmark(docs: DataFrame, items: DataFrame, least: float = 0.4) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    leaks = stored(_matches(docs, items, least).select(F.col("row").alias("leak")).distinct(), "leaks")
    return docs.join(leaks, _row_key() == F.col("leak"), "left_anti")
