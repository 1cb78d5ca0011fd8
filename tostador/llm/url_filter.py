"""Verdicts on URLs from a list of host and path rules.

A rule such as ``example.com/en/`` fits its host and all subdomains where the URL's path starts with the
rule's. Each distinct URL gives the few canonical forms a fitting rule could have. A blocked Bloom
filter over the listed rules (all bits of a key lie in one 512-bit block) drops most forms that are not
listed; the others are joined with the list, which removes the filter's false positives. The longest
rule wins, and block wins over allow on the same rule.

Defined results: a null URL, or one without ``://``, has an empty host and path; URLs that no rule fits
are allowed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23
"""Size of the filter; a longer list only lets more forms through to the join."""

BLOCK, PROBES = 512, 6


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path up to the query or fragment."""
    after = F.when(F.instr(url, "://") > 0, F.expr("substring(u, instr(u, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def _bits(key: str) -> Column:
    """The bits of a key: a block, and places within it from a second hash."""
    block = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS // BLOCK)) * BLOCK
    return F.array(*(block + F.pmod(F.shiftright(F.xxhash64(key, F.lit(7)), 9 * k), F.lit(BLOCK)) for k in range(PROBES)))


def _filter(rules: DataFrame) -> np.ndarray:
    """The Bloom filter as 64-bit words; tasks combine their bits before the driver gets them."""
    bits = rules.select(F.explode(_bits("rule")).alias("bit"))
    words = bits.groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("set"))
    out, found = np.zeros(FILTER_BITS // 64, np.int64), words.toArrow()
    out[found["word"].to_numpy()] = found["set"].to_numpy()
    return out.view(np.uint64)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict); ``rules`` has host, path and verdict (allow or block)."""
    listed = rules.groupBy(F.concat("host", "path").alias("rule")).agg(
        F.max("verdict").alias("verdict"), F.first(F.length("path")).alias("size")
    )
    sizes = [row[0] for row in listed.select("size").distinct().orderBy("size").collect()]
    sent = pages.sparkSession.sparkContext.broadcast(_filter(listed))

    @F.arrow_udf("boolean")
    def maybe_listed(bits: pa.Array) -> pa.Array:
        at = bits.flatten().to_numpy().reshape(-1, PROBES)
        held = sent.value[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)
        return pa.array(held.all(axis=1))

    host, path = host_and_path(F.col("u"))
    judged = pages.select("page_id", F.col("url").alias("u")).select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.array(*(F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in sizes or [0]))
    keys = (
        judged.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", F.explode(F.transform(starts, lambda p: F.concat("suffix", p))).alias("rule"))
        .where("rule is not null")
    )
    longest = F.struct(F.length("rule"), "rule")
    found = (
        keys.where(maybe_listed(_bits("rule")))
        .join(listed.select("rule", "verdict"), "rule")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), longest).alias("best"))
    )
    return judged.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )
