"""Exact duplicates of texts, owned by compressed tries.

Texts are equal when they are the same bytes after every run of ASCII white space became one space.
They are dealt out by length and content hash. Each task inserts whole texts into a Patricia trie
whose end nodes hold the smallest document id and the number of copies. Tries are built once before
and once after the shuffle, so a text with a billion copies crosses it once per task.

Defined results: a null text counts as empty; a null id counts as larger than any other; rows that
repeat both id and text are copies of one another, and ``first_copies`` keeps one of them.
"""

from __future__ import annotations

import contextlib
import hashlib
import pickle
import shutil
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tostador.llm import words as W

TRIE_BYTES = 64 << 20
"""Memory a task's trie takes before it spills a subtree."""

NODE_BYTES = 300
"""Memory of a node beside the bytes of its label."""

NO_ID = (1 << 63) - 1

_SCHEMA = "text string, keep_id bigint, copies bigint"


class _Node:
    __slots__ = ("label", "children", "keep_id", "copies", "spilled", "size")

    def __init__(self, label: bytes):
        self.label, self.children, self.spilled = label, {}, None
        self.keep_id, self.copies, self.size = NO_ID, 0, len(label)


def _shared(a: bytes, b: bytes, at: int) -> int:
    """Length of the common prefix of a and b[at:], by halving."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[at + low : at + mid]:
            low = mid
        else:
            high = mid - 1
    return low


class Trie:
    """A compressed radix trie of byte strings that spills its largest subtree when it is full."""

    def __init__(self, most_bytes: int = TRIE_BYTES):
        self.root, self.most, self.held = _Node(b""), most_bytes, 0

    def insert(self, text: bytes, keep_id: int, copies: int) -> None:
        node, at = self.root, 0
        while at < len(text) and node.spilled is None:
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.held += len(child.label) + NODE_BYTES
            elif not text.startswith(child.label, at):
                keep = _shared(child.label, text, at)
                upper = node.children[text[at]] = _Node(child.label[:keep])
                child.label = child.label[keep:]
                upper.children[child.label[0]] = child
                self.held += NODE_BYTES
                child = upper
            node, at = child, at + len(child.label)
        if node.spilled is not None:
            pickle.dump((text, keep_id, copies), node.spilled)
            return
        node.keep_id, node.copies = min(node.keep_id, keep_id), node.copies + copies
        if self.held > self.most:
            self._spill()

    def _spill(self) -> None:
        """Move the largest subtree below the first fork to a file of this task."""
        fork, prefix = self.root, b""
        while len(fork.children) == 1 and not fork.copies:
            fork = next(iter(fork.children.values()))
            prefix += fork.label
        sizes = {k: sum(len(n.label) + NODE_BYTES for n, _ in _walk(c, b"")) for k, c in fork.children.items() if c.spilled is None}
        if not sizes or len(fork.children) == 1 and not fork.copies:
            return
        node = fork.children[max(sizes, key=sizes.get)]
        file = tempfile.TemporaryFile()
        for inner, text in _walk(node, prefix):
            if inner.spilled is not None:
                inner.spilled.seek(0)
                shutil.copyfileobj(inner.spilled, file)
                inner.spilled.close()
            elif inner.copies:
                pickle.dump((text, inner.keep_id, inner.copies), file)
        self.held -= max(sizes.values()) - len(node.label) - NODE_BYTES
        node.children, node.copies, node.keep_id, node.spilled = {}, 0, NO_ID, file

    def owners(self) -> Iterator[tuple[bytes, int, int]]:
        """Each distinct text once, with its smallest id and its copies."""
        for node, text in _walk(self.root, b""):
            if node.spilled is not None:
                node.spilled.seek(0)
                inner = Trie(self.most)
                with node.spilled as file, contextlib.suppress(EOFError):
                    while True:
                        inner.insert(*pickle.load(file))
                yield from inner.owners()
            elif node.copies:
                yield text, node.keep_id, node.copies


def _walk(node: _Node, prefix: bytes) -> Iterator[tuple[_Node, bytes]]:
    stack = [(node, prefix + node.label)]
    while stack:
        node, text = stack.pop()
        yield node, text
        stack += [(child, text + child.label) for child in node.children.values()]


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    W.forget_models()
    trie = Trie()
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        for text, keep_id, copies in zip(texts, batch["keep_id"].to_pylist(), batch["copies"].to_pylist(), strict=True):
            trie.insert(text.as_py(), keep_id, copies)
    rows: list[tuple[bytes, int, int]] = []
    size = 0
    for row in trie.owners():
        rows.append(row)
        size += len(row[0])
        if size > 8 << 20:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
    texts, ids, copies = zip(*rows, strict=True)
    return pa.RecordBatch.from_pydict(
        {"text": pa.array(texts, pa.binary()).cast(pa.string()), "keep_id": ids, "copies": copies}
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owners of a partition under their texts' SHA-256 instead of the texts."""
    for batch in _own(batches):
        digests = [hashlib.sha256(t.as_py()).hexdigest() for t in batch["text"].cast(pa.binary())]
        yield pa.RecordBatch.from_pydict({"sha": digests, "keep_id": batch["keep_id"], "copies": batch["copies"]})


def normal_text(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def owners(docs: DataFrame) -> DataFrame:
    """One row per distinct text: its SHA-256, smallest document id and number of copies."""
    rows = docs.select(
        normal_text(F.col("text")).alias("text"),
        F.coalesce("doc_id", F.lit(NO_ID)).cast("bigint").alias("keep_id"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    return (
        rows.mapInArrow(_own, _SCHEMA)
        .repartition(F.octet_length("text"), F.xxhash64("text"))
        .mapInArrow(_digest, "sha string, keep_id bigint, copies bigint")
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """Per document: id, id of the copy that stays, size of its group, whether it stays, and text SHA-256."""
    rows = docs.select("doc_id", F.sha2(normal_text(F.col("text")), 256).alias("sha"))
    keep = F.when(F.col("keep_id") != NO_ID, F.col("keep_id"))
    return rows.join(owners(docs), "sha").select(
        "doc_id",
        keep.alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def first_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, one per distinct text, with all their columns."""
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.sha2(normal_text(F.col("text")), 256).alias("sha"),
        F.coalesce("doc_id", F.lit(NO_ID)).cast("bigint").alias("keep_id"),
    )
    again = Window.partitionBy("sha", "keep_id").orderBy(F.xxhash64("doc"))
    kept = rows.join(owners(docs).select("sha", "keep_id"), ["sha", "keep_id"])
    return kept.withColumn("nth", F.row_number().over(again)).where("nth = 1").select("doc.*")
