"""Groups of near-duplicate texts: an exact self-join on the Jaccard similarity of word n-grams.

The incidence matrix has a row per distinct n-gram set and a column per n-gram. Its product with its
own transpose counts shared n-grams. Columns are ordered from rare to frequent, and only the first
cells of each row enter the product: as many as two rows above the threshold can differ in, plus a
margin k. Two such rows share at least k of these cells, so pairs with a smaller count are discarded
and the others are settled on their whole sets.

Equal sets are one row, so copies never meet each other. First each row meets only one other, the hub
it shares most cells with; a column's hub is a row with few cells of its own. Rows linked by that form
components, and then only pairs from different components are multiplied out, over the columns where
their first shared cell can stand. No link between different components can be missed.

A column may hold a large part of all rows. Such columns are dealt out in blocks of rows: what is known of
a whole column is added up from its blocks, and in the product each block of one factor meets the whole
column of the other, so no task gathers a frequent n-gram.

Defined results: a text without words links with nothing; a text with fewer than n words has its
whole sequence as its one n-gram; rows without an id link with nothing and have no component; rows
that repeat an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tostador.llm import words as W
from tostador.llm.components import components
from tostador.llm.storage import added_up, stored, table_rows

GRAM_SLOTS = 1 << 21
"""Cells of the n-gram frequency table that orders the columns; n-grams may share a cell."""

ID_SLOTS = 1 << 22
"""Cells of the table that marks documents whose whole sets are needed."""


BLOCK_ROWS = 1 << 10
"""Rows of a column that one task multiplies at a time, about."""


def _blocks(cell: Column) -> Column:
    """Blocks into which a column's rows are dealt: the top bits of a cell hold its frequency level."""
    return F.ceil(F.pow(F.lit(2.0), F.shiftrightunsigned(cell, 58) / 2) / BLOCK_ROWS).cast("int")


def _block() -> Column:
    """The block of a row (id, cell)."""
    return F.when(_blocks(F.col("cell")) > 1, F.pmod(F.xxhash64("id"), _blocks(F.col("cell")))).otherwise(0).cast("int")


def _with_column_values(rows: DataFrame, **values: Column) -> DataFrame:
    """Rows with aggregates over all rows of their cell; those of frequent cells are joined to combined ones."""
    frequent = _blocks(F.col("cell")) > 1
    near = rows.where(~frequent).select("*", *(v.over(Window.partitionBy("cell")).alias(k) for k, v in values.items()))
    often = rows.where(frequent)
    totals = often.groupBy("cell").agg(*(v.alias(k) for k, v in values.items()))
    return near.unionByName(often.join(totals, "cell"))


def _slot(hashes: np.ndarray, slots: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - slots.bit_length() + 1)).astype(np.int64)


def _counter(n: int):
    """A function that counts the n-grams of a task's texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(GRAM_SLOTS, np.int64)
        for batch in batches:
            for start, end in W.text_slices(batch["text"]):
                grams, _ = W.shingles(W.split(batch["text"][start:end]), n)
                counts += np.bincount(_slot(grams, GRAM_SLOTS), minlength=GRAM_SLOTS)
        yield from table_rows(counts)

    return count


def _sets(column: pa.Array, n: int, levels: np.ndarray) -> Iterator[np.ndarray]:
    """Per text its sorted set of n-grams: frequency level first, then hash."""
    grams, first = W.shingles(W.split(column), n)
    cells = (levels[_slot(grams, GRAM_SLOTS)].astype(np.uint64) << np.uint64(58)) | (grams >> np.uint64(6))
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        part = np.sort(cells[start:end])
        yield part[np.concatenate([[True], part[1:] != part[:-1]])] if len(part) else part


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32), flat)


def margin(size: int) -> int:
    """Shared cells asked of the shortened rows of two similar sets of this size or more."""
    return 1 + size // 40


def ngram_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of docs (doc_id, text): doc_id, n_shingles and component_id.

    Documents link when they share at least ``percent`` per cent of the union of their n-grams. The
    component is the smallest id that can be reached over links.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    context = docs.sparkSession.sparkContext
    frequency = added_up(docs.select("text").mapInArrow(_counter(n), "part int, cells binary"), (GRAM_SLOTS,))
    levels = context.broadcast(np.minimum(2 * np.log2(frequency + 1), 63).astype(np.uint8))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["text"]
            for start, end in W.text_slices(column):
                sizes, keys, heads = [], [], []
                for cells in _sets(column[start:end], n, levels.value):
                    size = len(cells)
                    with np.errstate(over="ignore"):
                        sums = (W.mix(cells).sum(dtype=np.uint64), W.mix(cells ^ np.uint64(size + 1)).sum(dtype=np.uint64))
                    sizes.append(size)
                    keys.append(b"".join(int(s).to_bytes(8, "little") for s in sums) if size else None)
                    heads.append(cells[: size + (-size * percent) // 100 + margin(size)])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][start:end],
                        "size": pa.array(sizes, pa.int64()),
                        "key": pa.array(keys, pa.binary()),
                        "head": _lists(heads),
                    }
                )

    sets = stored(docs.mapInArrow(rows, "doc_id bigint, size bigint, key binary, head array<bigint>"), "sets")
    classes = (
        sets.where("doc_id is not null and key is not null")
        .groupBy("key")
        .agg(F.min(F.struct("doc_id", "size", "head")).alias("one"))
        .select("key", F.col("one.doc_id").alias("id"), F.col("one.size").alias("size"), F.col("one.head").alias("head"))
    )
    cells = classes.select("id", "size", F.posexplode("head").alias("place", "cell"))
    least = 1 + F.floor(F.col("size") / 40)
    in_block = F.count("*").over(Window.partitionBy("cell", "block"))
    shared = cells.withColumn("block", _block()).withColumn("rows", in_block)
    shared = stored(shared.where((F.col("rows") > 1) | (_blocks(F.col("cell")) > 1)).drop("block", "rows"), "cells")
    # The smallest partner that a row can link with sets how many cells they share at least.
    fewest = 1 + F.floor(F.col("size") * percent / 4000)
    linkable = shared.groupBy("id", "size").agg(F.count("*").alias("held")).where(F.col("held") >= fewest)
    linkable = stored(linkable.select("id", "held"), "linkable")
    whole = _whole_sets(docs, linkable.select("id"), n, levels)
    shared = stored(shared.join(linkable, "id"), "linkable_cells")

    def both(size: str) -> Column:
        """Cells that two whole rows share at least if they meet the threshold."""
        return F.ceil((F.col("size") + F.col(size)) * percent / (100 + percent) - 1e-9)

    def wanted(size: str) -> Column:
        """Cells that two shortened rows share if the whole rows meet the threshold.

        Of the cells that both whole rows have, those missing here lie in the rest of one of them.
        """
        rest = (F.ceil(F.col(c) * percent / 100) - 1 - F.floor(F.col(c) / 40) for c in ("size", size))
        return both(size) - F.greatest(*rest, F.lit(0))

    order = F.struct(F.col("size") - F.col("held"), F.xxhash64("id"), "id", "size", "held")
    counts = (
        _with_column_values(shared.select("id", "size", "held", "cell"), hub=F.min(order))
        .where("id != hub.id")
        .where(F.least("held", "hub.held") >= wanted("hub.size"))
        .groupBy("id", "size", F.col("hub.id").alias("b"))
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least)
    )
    best = counts.groupBy(F.col("id").alias("a")).agg(F.max_by("b", F.struct("n", "b")).alias("b"))
    links = _similar(best, whole, percent)

    placed = shared.join(components(links).withColumnRenamed("node", "id"), "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    apart = _with_column_values(placed, low=F.min("component"), high=F.max("component")).where("low != high")
    apart = stored(apart.drop("low", "high"), "apart")
    other = apart.select("cell", *(F.col(c).alias(f"{c}_b") for c in ("id", "size", "held", "place", "component")))
    other = other.select("*", F.explode(F.sequence(F.lit(0), _blocks(F.col("cell")) - 1)).alias("block"))
    # Behind the first cell that two linked rows share come all their other shared cells, so it stands early.
    early = F.greatest(F.col("place") - F.col("size"), F.col("place_b") - F.col("size_b")) <= -both("size_b")
    pairs = (
        apart.withColumn("block", _block())
        .join(other, ["cell", "block"])
        .where("component < component_b")
        .where(F.least("held", "held_b") >= wanted("size_b"))
        .where(early)
        .select(F.col("id").alias("a"), F.col("id_b").alias("b"))
        .distinct()
    )
    links = links.unionByName(_similar(pairs, whole, percent))
    groups = classes.select("key", "id").join(components(links).withColumnRenamed("node", "id"), "id", "left")
    return sets.select("doc_id", "size", "key").join(
        groups.select("key", F.coalesce("component", "id").alias("component")), "key", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def _whole_sets(docs: DataFrame, wanted: DataFrame, n: int, levels) -> DataFrame:
    """Whole n-gram sets (id, cells) of the wanted documents, and of a few others."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(ID_SLOTS, np.int64)
        for batch in batches:
            marks[_slot(W.mix(batch["id"].to_numpy().view(np.uint64)), ID_SLOTS)] = 1
        yield from table_rows(marks)

    marked = added_up(wanted.mapInArrow(mark, "part int, cells binary"), (ID_SLOTS,)) > 0
    sent = docs.sparkSession.sparkContext.broadcast(marked)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy().view(np.uint64)
            batch = batch.filter(pa.array(sent.value[_slot(W.mix(ids), ID_SLOTS)]))
            for start, end in W.text_slices(batch["text"]):
                cells = list(_sets(batch["text"][start:end], n, levels.value))
                yield pa.RecordBatch.from_pydict({"id": batch["doc_id"][start:end], "cells": _lists(cells)})

    return stored(docs.where("doc_id is not null").mapInArrow(whole, "id bigint, cells array<bigint>"), "whole_sets")


def _similar(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole n-gram sets meet the threshold."""
    both = F.size(F.array_intersect("cells_a", "cells_b"))
    return stored(
        stored(pairs, "pairs")
        .join(whole.select(F.col("id").alias("b"), F.col("cells").alias("cells_b")), "b")
        .join(whole.select(F.col("id").alias("a"), F.col("cells").alias("cells_a")), "a")
        .where(both * 100 >= (F.size("cells_a") + F.size("cells_b") - both) * percent)
        .select("a", "b"),
        "similar",
    )


def one_per_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents that stay, one per group of near duplicates, with all their columns.

    Of each group the smallest id stays; documents without an id stay.
    """
    drop = ngram_groups(docs, n, percent).where("doc_id != component_id").select(F.col("doc_id").alias("gone"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("bigint").alias("gone"))
    return rows.join(drop, "gone", "left_anti").select("doc.*")
