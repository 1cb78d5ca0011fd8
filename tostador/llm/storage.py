"""Intermediate tables and fixed-size count tables that many tasks add to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS = 1 << 16
"""Cells of a count table that travel in one row."""


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path below the folder that driver and executors share (spark.checkpoint.dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_intermediate"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so later steps never recompute it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_rows(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's count table as rows (part, cells); parts without counts are left out."""
    flat = table.reshape(-1).astype(np.int64)
    parts = [k for k in range(0, len(flat), CELLS) if flat[k : k + CELLS].any()]
    for k in parts:
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([k // CELLS], pa.int32()), "cells": [_packed(flat[k : k + CELLS])]}
        )


def _packed(cells: np.ndarray) -> bytes:
    """Cells in the narrowest width that holds them, width first."""
    width = np.min_scalar_type(int(cells.max(initial=0)))
    return bytes([width.itemsize]) + cells.astype(width).tobytes()


def _unpacked(cells: bytes) -> np.ndarray:
    return np.frombuffer(cells, f"u{cells[0]}", offset=1).astype(np.int64)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, cells in zip(batch["part"].to_pylist(), batch["cells"].to_pylist(), strict=True):
            sums[part] = sums.get(part, 0) + _unpacked(cells)
    for part, cells in sums.items():
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "cells": [_packed(cells)]})


def added_up(tables: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of the count tables of all tasks.

    Parts are added in two steps, first in up to 32 groups of tasks, so no task sees the tables of
    all others. What reaches the driver has the fixed size of one table.
    """
    for keys in (["part", F.pmod(F.spark_partition_id(), F.lit(32))], ["part"]):
        tables = tables.repartition(*keys).mapInArrow(_add, "part int, cells binary")
    total = np.zeros(int(np.prod(shape)), np.int64)
    found = tables.toArrow()
    for part, packed in zip(found["part"], found["cells"], strict=True):
        cells, start = _unpacked(packed.as_py()), part.as_py() * CELLS
        total[start : start + len(cells)] = cells
    return total.reshape(shape)
