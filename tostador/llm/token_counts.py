"""Number of tokens of whole texts, without making the tokens of any text.

For sentencepiece BPE vocabularies whose pieces hold spaces only at their beginning. Such a text can be
cut before each run of spaces, and around line breaks and tabs, without changing its tokens. The parts
(pre-tokens) repeat endlessly, so three steps suffice: collect the distinct ones, count the pieces of each
once, and add up those counts over every document's own pre-token frequencies.

That last step is a join in two halves. The counts of the pre-tokens that occur in most parts of the table,
at most ``FREQUENT`` of them, are sent to all tasks and added while the texts are read. Only the others,
which are rare by construction, travel: each document's frequencies of them are joined to the counts.

Defined results: a null or empty text has no token; rows without an id, or that repeat one, are counted one
by one; other columns are not read. Strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tostador.llm import words as W
from tostador.llm.storage import stored

FREQUENT = 1 << 20
"""Pre-tokens whose counts are sent to all tasks; each takes 12 bytes."""

REMEMBERED = 1 << 21
"""Distinct pre-tokens a task remembers having reported; beyond that it reports some again."""

SPACE = "▁"


def pre_tokens(column: pa.Array) -> W.Words:
    """The parts of each text that are tokenised independently; together they are the whole text."""
    # The vocabulary writes a space as this sign, and puts one before each text.
    column = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), SPACE, " ")
    none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    column = pc.binary_join_element_wise(pc.if_else(pc.equal(column, none), none, space), column, none)
    data, rows = W.text_bytes(column)
    space, alone = data == 0x20, (data == 0x0A) | (data == 0x09)
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & ~space[:-1] | alone[1:] | alone[:-1]
    return W.hashed(data, rows, *W.runs(data, rows, np.ones(len(data), bool), cut), False)


@lru_cache(1)
def _model(path: str):
    """The vocabulary, if texts may be cut as ``pre_tokens`` does."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.vocab_size()) if not model.is_control(k)]
    if any(SPACE in p.lstrip(SPACE) or "\n" in p or "\t" in p for p in pieces):
        raise ValueError(f"{path} has pieces that reach over the end of a word")
    return model


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (hash, part) for the distinct pre-tokens of a task."""
    seen = np.zeros(0, np.uint64)
    for batch in batches:
        for start, end in W.text_slices(batch["text"]):
            parts = pre_tokens(batch["text"][start:end])
            hashes, at = np.unique(parts.hashes, return_index=True)
            place = np.searchsorted(seen, hashes)
            new = np.append(seen, np.uint64(0))[place] != hashes
            new |= place == len(seen)
            seen = hashes if len(seen) > REMEMBERED else np.insert(seen, place[new], hashes[new])
            texts = pa.array(W.word_bytes(parts, at[new], False), pa.binary())
            yield pa.RecordBatch.from_pydict({"hash": hashes[new].view(np.int64), "part": texts})


def _count_pieces(path: str):
    """A function that adds to each pre-token the number of its pieces."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Behind a line break no space is put before the part; the two pieces of that are taken off.
            texts = ["\n" + t for t in batch["part"].cast(pa.string()).to_pylist()]
            pieces = [len(ids) - 2 for ids in _model(path).encode(texts, num_threads=1)]
            row = {"hash": batch["hash"], "pieces": pa.array(pieces, pa.int32()), "tasks": batch["tasks"]}
            yield pa.RecordBatch.from_pydict(row)

    return count


def piece_counts(docs: DataFrame, path: str) -> DataFrame:
    """Rows (hash, pieces, tasks), one for each distinct pre-token of all texts."""
    parts = docs.select("text").mapInArrow(_distinct, "hash bigint, part binary")
    parts = parts.groupBy("hash").agg(F.min("part").alias("part"), F.count("*").alias("tasks"))
    return stored(parts.mapInArrow(_count_pieces(path), "hash bigint, pieces int, tasks bigint"), "pieces")


def _most_used(counts: DataFrame, most: int) -> DataFrame:
    """The pre-tokens found by the largest numbers of tasks, at most so many."""
    held, least = 0, None
    for row in counts.groupBy("tasks").count().orderBy(F.desc("tasks")).toLocalIterator():
        held += row["count"]
        if held > most:
            break
        least = row.tasks
    return counts.where(F.col("tasks") >= least) if least is not None else counts.where("false")


def token_counts(docs: DataFrame, path: str, frequent: int = FREQUENT) -> DataFrame:
    """Rows (doc_id, n_bytes, n_tokens) for all documents with the vocabulary file at ``path``."""
    counts = piece_counts(docs, path)
    table = _most_used(counts, frequent).select("hash", "pieces").toArrow()
    order = np.argsort(table["hash"].to_numpy().view(np.uint64))
    known = table["hash"].to_numpy().view(np.uint64)[order], table["pieces"].to_numpy()[order]
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, pieces = sent.value
        for batch in batches:
            for start, end in W.text_slices(batch["text"]):
                text = batch["text"][start:end]
                parts = pre_tokens(text)
                hashes, back = np.unique(parts.hashes, return_inverse=True)
                place = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                there = keys[place] == hashes if len(keys) else np.zeros(len(hashes), bool)
                own = np.where(there, pieces[place], 0) if len(keys) else np.zeros(len(hashes))
                rare = np.flatnonzero(~there[back])
                row = np.searchsorted(parts.first, rare, side="right") - 1
                # Each document's frequencies of the others: distinct pairs of document and pre-token.
                pairs, uses = np.unique(row * np.int64(len(hashes)) + back[rare], return_counts=True)
                offsets = np.searchsorted(pairs, np.arange(len(text) + 1) * np.int64(len(hashes)))
                others = pa.StructArray.from_arrays(
                    [hashes[pairs % max(len(hashes), 1)].view(np.int64), uses.astype(np.int64)], ["hash", "uses"]
                )
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][start:end],
                        "n_bytes": pc.fill_null(pc.binary_length(text), 0).cast(pa.int64()),
                        "known": W.sums(own[back], parts.first).astype(np.int64),
                        "others": pa.ListArray.from_arrays(offsets.astype(np.int32), others),
                    }
                )

    schema = docs.select("doc_id").schema.add("n_bytes", "long").add("known", "long")
    schema = schema.add("others", ArrayType(StructType().add("hash", "long").add("uses", "long")))
    # Written with a number for each row, so that rows with the same id stay apart.
    read = docs.select("doc_id", "text").mapInArrow(add, schema)
    rows = stored(read.select(F.monotonically_increasing_id().alias("row"), "*"), "known_tokens")
    missing = (
        rows.select("row", F.inline("others"))
        .join(counts.select("hash", "pieces"), "hash")
        .groupBy("row")
        .agg(F.sum(F.col("uses") * F.col("pieces")).alias("more"))
    )
    n_tokens = F.col("known") + F.coalesce("more", F.lit(0))
    return rows.drop("others").join(missing, "row", "left").select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))
