"""Files of token ids from which single documents can be read.

A file holds one zstandard frame per document, in ascending order of ids, then a skippable frame with
the document ids, then the seek table of the public zstandard seekable format: compressed size,
decompressed size and checksum (low 32 bits of XXH64) of every frame. A reader fetches the end of the
file and then only the frames it wants; other zstandard tools read the file as one stream of ids.

Ids are little-endian unsigned integers of 16 bits where the vocabulary allows it, else of 32. Tasks
write under a name of their own and then rename, so a repeated task leaves one whole file.

Defined results: a null or empty text has only the end id; documents without an id come first; rows
that repeat an id each keep a frame. Other columns are not read.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tostador.llm import words as W
from tostador.llm.storage import new_folder, stored
from tostador.llm.tokens import encoder

SKIPPABLE_IDS, SKIPPABLE_SEEK, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NO_ID = -(1 << 63)


def _open(path: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub("^file:/+", "/", path))


class FrameWriter:
    """Writes one file; documents are added in ascending order of their ids."""

    def __init__(self, sink, width: int):
        import zstandard

        self.sink, self.width, self.ids = sink, width, []
        self.press, self.entries = zstandard.ZstdCompressor(level=1), []

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        import xxhash

        raw = tokens.astype(f"<u{self.width}").tobytes()
        frame = self.press.compress(raw)
        self.sink.write(frame)
        self.entries.append(struct.pack("<III", len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        held = bytes([self.width]) + np.array(self.ids, "<i8").tobytes()
        self.sink.write(struct.pack("<II", SKIPPABLE_IDS, len(held)) + held)
        self.entries.append(struct.pack("<III", len(held) + 8, 0, 0))
        table = b"".join(self.entries) + struct.pack("<IBI", len(self.entries), 0x80, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE_SEEK, len(table)) + table)


def read_documents(path: str, wanted: Sequence[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of a file with their token ids, or only the wanted ones; damaged frames raise."""
    import xxhash
    import zstandard

    system, place = _open(path)
    with system.open_input_file(place) as file:
        count, _, magic = struct.unpack("<IBI", file.read_at(9, file.size() - 9))
        if magic != SEEKABLE:
            raise ValueError(f"no seek table at the end of {path}")
        table = np.frombuffer(file.read_at(count * 12, file.size() - 9 - count * 12), "<u4").reshape(-1, 3)
        begin = np.cumsum(table[:, 0], dtype=np.int64) - table[:, 0]
        held = file.read_at(int(table[-1, 0]) - 8, int(begin[-1]) + 8)
        width, ids = held[0], np.frombuffer(held, "<i8", offset=1)
        unpress = zstandard.ZstdDecompressor()
        rows = np.arange(len(ids)) if wanted is None else np.flatnonzero(np.isin(ids, wanted))
        for k in rows.tolist():
            raw = unpress.decompress(file.read_at(int(table[k, 0]), int(begin[k])))
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != table[k, 2]:
                raise ValueError(f"frame {k} of {path} is damaged")
            yield None if ids[k] == NO_ID else int(ids[k]), np.frombuffer(raw, f"<u{width}")


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Encode and write all documents; returns a row (part, path, documents, tokens) per file."""
    folder = folder or new_folder(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        writer = None
        for batch in batches:
            for start, end in W.text_slices(batch["text"]):
                if writer is None:
                    part = TaskContext.get().partitionId()
                    system, place = _open(folder)
                    system.create_dir(place)
                    attempt = f"{place}/.{part}-{uuid.uuid4().hex}"
                    sink = system.open_output_stream(attempt)
                    size = max(end_id, encoder(tokenizer).tokenizer.get_vocab_size() - 1)
                    writer, tokens = FrameWriter(sink, 2 if size < 1 << 16 else 4), 0
                ids, first = encoder(tokenizer).encode(batch["text"][start:end], end_id)
                for k, doc_id in enumerate(batch["doc_id"][start:end].to_pylist()):
                    writer.add(doc_id, ids[first[k] : first[k + 1]])
                tokens += len(ids)
        if writer is not None:
            writer.close()
            sink.close()
            system.move(attempt, f"{place}/part-{part:05d}.zst")
            row = {"part": [part], "path": [f"{folder}/part-{part:05d}.zst"], "documents": [len(writer.ids)]}
            yield pa.RecordBatch.from_pydict(row | {"tokens": [tokens]})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "part bigint, path string, documents bigint, tokens bigint"), "files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Rows (doc_id, start, tokens) of all files; start counts the ids of all documents before."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                rows: list[tuple] = []
                size = 0
                for doc_id, ids in read_documents(path):
                    rows.append((doc_id, start, ids.astype("<u4").tobytes()))
                    start, size = start + len(ids), size + len(ids)
                    if size > 1 << 20:
                        yield _rows(rows)
                        rows, size = [], 0
                if rows:
                    yield _rows(rows)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
        ["doc_id", "start", "ids"],
    )


def round_trip(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write all documents and read them back: doc_id, start, n_tokens and CRC-32 of the 32-bit ids."""
    return read_tokens(write_tokens(docs, tokenizer, end_id)).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
