"""Upsert of a source batch into a target table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_key(
    target: DataFrame, source: DataFrame, key: str, batch_columns: Sequence[str] = ()
) -> DataFrame:
    """Replace target rows whose key occurs in the source, add new keys, keep the rest.

    Rows with a NULL key cannot be matched, so they are kept from both sides. To make a
    repeated merge of the same source change nothing, target rows carrying a source batch
    (equal ``batch_columns``) are treated as that batch's earlier copy and replaced.
    Repeated rows stay repeated.
    """
    cols = target.columns
    source = source.select(*cols)
    if batch_columns:
        batches = source.select(*batch_columns).distinct()
        target = target.join(batches, list(batch_columns), "left_anti").select(*cols)
    has_key = F.col(key).isNotNull()
    source_keys = source.where(has_key).select(key).distinct()
    kept = target.where(has_key).join(source_keys, key, "left_anti").select(*cols)
    return source.unionByName(kept).unionByName(target.where(~has_key))
