import random
import re

from tests.llm.helpers import ODD_TEXTS, documents
from tostador.llm.periodic_runs import periodic_runs


def plain_runs(words):
    """All runs, by trying every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period) and (start, length) not in found:
                found[start, length] = period
            start = max(end, start + 1) if end > start else start + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_rest(words, runs):
    gone = {k for s, n, p in runs for k in range(s + p, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up(rng):
    """Texts of few distinct words with repeated, interrupted and nested stretches."""
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.choice("abcdeABCé") for _ in range(rng.choice([1, 1, 2, 3, 5, 9, 14]))]
        if rng.random() < 0.3:
            unit = unit * rng.randint(2, 9) + [rng.choice("xyz")]
        part = unit * rng.randint(1, 12)
        words += part[: rng.randint(0, len(part))]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_those_of_every_period(spark):
    rng = random.Random(8)
    texts = [made_up(rng) for _ in range(600)]
    texts += [t for t in ODD_TEXTS if len(t or "") < 300_000] + ["word " * 23, "word " * 24, "a b " * 12, "a b c d e f g h i " * 3]
    for row in periodic_runs(documents(spark, texts)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs, texts[row.doc_id]
        assert row.collapsed == plain_rest(words, runs), texts[row.doc_id]


def test_very_long_texts_repeated_ids_and_empty_tables(spark):
    docs = documents(spark, ["word " * 60_000, "w " * 30, "w " * 30, None], ids=[None, 4, 4, 4])
    rows = sorted((r.runs[0].length if r.runs else 0, r.collapsed) for r in periodic_runs(docs).collect())
    assert rows == [(0, ""), (30, "w"), (30, "w"), (60_000, "word")]
    assert periodic_runs(docs.where("false")).collect() == []
