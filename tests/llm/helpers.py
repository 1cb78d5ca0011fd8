"""Small invented corpora for the tests of text jobs."""

import random

ODD_TEXTS = [None, "", " ", "\n\t ", "a", "Ünïcode wörds — 漢字 🙂", "x" * 300_000, "word " * 60_000, "\x00 nul", "a  b\x0bc"]
"""Null, empty, blank, very long, repeated and non-ASCII texts."""


def random_words(rng: random.Random, count: int, vocabulary: int = 400) -> list[str]:
    return [f"w{int(rng.random() ** 2 * vocabulary)}" for _ in range(count)]


def near_copies(rng: random.Random, families: int, singles: int) -> list[str]:
    """Families of edited copies of various closeness, beside unrelated texts that share one passage."""
    texts, passage = [], random_words(rng, 30)
    for _ in range(families):
        base = random_words(rng, rng.randint(3, 120))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 15)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(50)}"
            texts.append(" ".join(copy) if rng.random() < 0.7 else "\n".join(copy).upper())
    texts += [" ".join(random_words(rng, rng.randint(0, 60)) + passage) for _ in range(singles)]
    return texts


def documents(spark, texts, ids=None):
    """A documents table with a clashing extra column, in several partitions."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "s", len(t or ""), 7) for i, t in zip(ids, texts, strict=True)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, keep_id int"
    return spark.createDataFrame(rows, schema).repartition(5)
