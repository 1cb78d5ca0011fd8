import hashlib
import math
import random

import numpy as np

from tostador.llm.vector_codes import Slices, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code int, part string"


def plain_codes(rows, parts=4, rounds=4):
    """The same codes by comparing every vector with every entry."""
    kept = [(i, [math.floor(1024 * x) for x in v], c) for i, v, c in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    size = len(kept[0][1]) // parts
    cut = lambda v, k: v[k * size : (k + 1) * size]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    books = [[cut(v, k) for _, v, _ in kept[:256]] for k in range(parts)]
    best = lambda v, k: min((far(cut(v, k), e), n) for n, e in enumerate(books[k]))
    for _ in range(rounds):
        for k in range(parts):
            home = {}
            for _, v, _ in kept:
                home.setdefault(best(v, k)[1], []).append(cut(v, k))
            books[k] = [[sum(c) // len(home[n]) for c in zip(*home[n], strict=True)] if n in home else e
                        for n, e in enumerate(books[k])]
    sha = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = [(i, c, [best(v, k) for k in range(parts)]) for i, v, c in kept]
    by_label = {}
    for _, c, near in found:
        by_label[c] = by_label.get(c, 0) + sum(d for d, _ in near)
    return {i: (bytes(n for _, n in near).hex(), sum(d for d, _ in near), by_label[c], sha) for i, c, near in found}


def test_codes_equal_a_comparison_with_every_entry(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1, -0.5, 0, 0.25, rng.gauss(0, 0.2)]) for _ in range(8)], rng.choice([None, 1, 1, 2])) for i in range(700)]
    rows += [(700 + i, rows[i % 5][1], 1) for i in range(200)]
    rows += [(2000, None, 1), (2001, [], 1), (-5, [math.nan] + [0.0] * 7, 1), (-6, [None] * 8, 2), (-7, [math.inf] * 8, 2)]
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], c) for i, v, c in rows]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(5)
    found = vector_codes(table, "vec_id", "embedding", "label").collect()
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == plain_codes(rows)
    assert len(found) == 900


def test_few_vectors_odd_lengths_and_empty_tables(spark):
    rows = [(1, [1.0, 2.0, 3.0], 1), (2, [1.0, 2.0], 1), (None, [9.0, 2.0, 3.0], None), (1, [1.0, 2.0, 3.0], 1), (3, [1e30, 0.0, 0.0], 2)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)
    found = vector_codes(table, "vec_id", "embedding", "label").collect()
    assert sorted((r.vec_id or 0) for r in found) == [0, 1, 1, 3]
    assert vector_codes(table.where("false"), "vec_id", "embedding", "label").collect() == []


def test_bitmasks_never_miss_the_nearest_entry():
    rng = np.random.default_rng(2)
    for size in (1, 3, 16):
        entries = rng.integers(-300, 300, (200, size))
        entries[150:] = entries[:50]
        parts = np.concatenate([rng.integers(-900, 900, (500, size)), entries])
        far = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        entry, distance = Slices(entries).nearest(parts)
        assert (entry == far.argmin(axis=1)).all()
        assert (distance == far.min(axis=1)).all()
