"""License phrases and notices in texts, with Spark's own functions only.

Phrases are found wherever their words stand consecutively. Notices are found by an exact
set-similarity join: a block matches a notice when it has at least ``share`` of the notice's distinct
words. Blocks are the sentences of each line and, as notices are often wrapped, overlapping runs of words
in sentences that go on over single line breaks. Each run is twice as long as the longest notice, so a
notice stands whole in one of them, and words scattered over a long list do not add up to one. Words are ordered from rare to frequent over all documents. A matching
block must have one of the notice's first words in this order (prefix filter), enough words of its own
(length filter), and enough of the notice must be left from that word on (positional filter). Only
such pairs are compared in full.

Notices may differ in a single word. So a block does not get the label of a notice if all words that it
shares with it also belong to a closer one, which has more of these words, or fewer that are missing.
Two notices that stand side by side each have words of their own, and both count.

Words are runs of letters and digits of ASCII, and of all characters beyond it, in lower case.

Defined results: null and empty texts have no words and no labels; rows that repeat an id are scanned
one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
"""Label and words of each phrase."""

NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "licensed under the gnu general public license version"),
    ("lgpl", "licensed under the gnu lesser general public license version"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike license"),
]
"""Label and usual wording of each notice."""

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced(text: Column) -> Column:
    """Words of a text with one space before, between and after them; a single space without words."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), _BREAKS, " ")


def _words(text: Column) -> Column:
    return F.split(F.trim(text), " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _places(phrase: str) -> tuple[Column, Column, Column]:
    """Number of places of a phrase in column ``spaced``, and the first and last word where it starts."""
    held, near = f" {phrase} ", F.col("spaced")
    there = F.contains(near, F.lit(held))
    before = F.substring_index(near, held, 1)
    after = F.length(F.substring_index(near, held, -1))
    # A later place may share its first space with the one before, so the end is cut by length.
    last = F.left(near, F.length(near) - after - len(held))
    return (
        F.when(there, F.regexp_count(near, F.lit(f"(?={held})"))).otherwise(0),
        F.when(there, _spaces(before)),
        F.when(there, _spaces(last)),
    )


def _blocks(text: Column, longest: int) -> Column:
    """Word lists of each line's sentences, and of overlapping runs in sentences of several lines."""
    lines = F.transform(F.split(text, r"\n|[.!?]\s"), lambda line: _words(spaced(line)))
    wrapped = F.filter(F.split(text, r"\n\s*\n|[.!?]\s"), lambda sentence: F.contains(sentence, F.lit("\n")))

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - longest, F.lit(1)), F.lit(longest))
        return F.transform(starts, lambda start: F.slice(words, start, 2 * longest))

    return F.concat(lines, F.flatten(F.transform(wrapped, lambda sentence: runs(_words(spaced(sentence))))))


def notice_labels(docs: DataFrame, notices: list[tuple[str, str]], share: float) -> DataFrame:
    """Rows (doc_id, text_hash, labels, score) of the texts with a matching block."""
    wording = [(k, label, sorted(set(text.split()))) for k, (label, text) in enumerate(notices)]
    vocabulary = sorted({word for _, _, words in wording for word in words})
    known = F.array(*map(F.lit, vocabulary))
    near = docs.select(spaced(F.col("text")).alias("spaced"))
    found = near.select(F.explode(F.array_intersect(_words(F.col("spaced")), known)).alias("word"))
    frequency = {r.word: r["count"] for r in found.groupBy("word").count().collect()}  # at most the notices' words
    rows = []
    for number, label, words in wording:
        words.sort(key=lambda w: (frequency.get(w, 0), w))
        needed = math.ceil(share * len(words) - 1e-9)
        rows += [(w, number, label, words, needed, at) for at, w in enumerate(words[: len(words) - needed + 1])]
    schema = "word string, notice int, label string, words array<string>, needed int, place int"
    prefixes = docs.sparkSession.createDataFrame(rows, schema)
    rare = F.array(*map(F.lit, sorted({row[0] for row in rows})))

    longest = max((len(text.split()) for _, text in notices), default=1)
    blocks = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .where(F.arrays_overlap(_words(spaced(F.col("text"))), rare))
        .select("doc_id", "text_hash", F.posexplode(_blocks(F.col("text"), longest)).alias("at", "block"))
        .select("doc_id", "text_hash", "at", F.array_distinct("block").alias("own"))
        .select("*", F.explode(F.array_intersect("own", rare)).alias("word"))
    )
    matches = (
        blocks.join(prefixes, "word")
        .where((F.size("own") >= F.col("needed")) & (F.size("words") - F.col("place") >= F.col("needed")))
        .withColumn("shared", F.array_intersect("words", "own"))
        .where(F.size("shared") >= F.col("needed"))
        .withColumn("share", F.size("shared") / F.size("words"))
        .groupBy("doc_id", "text_hash", "at")
        .agg(F.collect_set(F.struct("label", "shared", "share")).alias("found"))  # at most one per notice
    )

    def closest(match: Column) -> Column:
        def closer(other: Column) -> Column:
            more = (F.size(other.shared) > F.size(match.shared)) | (other.share > match.share)
            return more & (F.size(F.array_except(match.shared, other.shared)) == 0)

        return ~F.exists("found", closer)

    return (
        matches.select("doc_id", "text_hash", F.explode(F.filter("found", closest)).alias("match"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("match.label").alias("labels"), F.max("match.share").alias("score"))
    )


def licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices=NOTICES, share: float = 0.8) -> DataFrame:
    """Per document the phrases' places and labels, all labels, and the closest notice's share."""
    places = {label: _places(phrase) for label, phrase in phrases.items()}
    none = F.lit(None).cast("int")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), spaced(F.col("text")).alias("spaced")).select(
        "doc_id",
        "text_hash",
        (_spaces(F.col("spaced")) - 1).cast("bigint").alias("n_words"),
        sum((count for count, _, _ in places.values()), F.lit(0)).cast("bigint").alias("n_base"),
        F.least(none, none, *(first for _, first, _ in places.values())).cast("bigint").alias("first_word"),
        F.greatest(none, none, *(last for _, _, last in places.values())).cast("bigint").alias("last_word"),
        F.array_compact(F.array(*(F.when(n > 0, F.lit(label)) for label, (n, _, _) in places.items()))).alias("base"),
    )
    more = notice_labels(docs, notices, share).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "labels", "score"
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return rows.join(more, same, "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        _joined(F.col("base")).alias("base_labels"),
        _joined(F.concat("base", F.coalesce("labels", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )
