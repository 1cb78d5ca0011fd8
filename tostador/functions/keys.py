"""Surrogate keys computed from values, so facts and dimensions need no lookup join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tostador.functions.text import _col


def surrogate_key(c: Column | str) -> Column:
    """SHA-256 of the text's UTF-8 bytes as 64 lower-case hex characters; NULL stays NULL."""
    return F.sha2(_col(c), 256)
