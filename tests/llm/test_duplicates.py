import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.helpers import ODD_TEXTS, documents, near_copies
from tostador.llm import exact_dedup, ngram_join
from tostador.llm.components import components
from tostador.llm.ngram_join import ngram_groups, one_per_group


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copy_groups_match_a_plain_grouping(spark):
    texts = ODD_TEXTS + ["one  two", "one two", "one\ntwo", "one two ", "One two"] * 3
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[normal(text)].append(i)
    rows = exact_dedup.copy_groups(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = normal(texts[row.doc_id])
        assert row.keep_id == groups[text][0] and row.group_size == len(groups[text])
        assert row.kept == (row.doc_id == row.keep_id)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    docs = documents(spark, ["a b", "a b", "a  b", "c", "c", None, ""], ids=[1, 1, None, None, None, 5, 4])
    kept = exact_dedup.first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [(-1, "c"), (1, "a b"), (4, "")]


def test_trie_that_spills_gives_the_same_owners():
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 9))).encode() * rng.randint(1, 3) for _ in range(3000)]
    for most in (1 << 20, 200, 5):
        trie, expected = exact_dedup.Trie(most), {}
        for i, text in enumerate(texts):
            trie.insert(text, i, 1)
            first, copies = expected.get(text, (i, 0))
            expected[text] = (first, copies + 1)
        found = list(trie.owners())
        assert len(found) == len(expected)
        assert {t: (i, c) for t, i, c in found} == expected


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(50, 50), (61, 60), (60, 61)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 130)} | {60: 60, 61: 60}


def plain_groups(texts, n, percent):
    """Component and set size of each text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in range(len(texts))}


@pytest.mark.parametrize(("seed", "n", "percent"), [(1, 4, 85), (2, 5, 80), (3, 2, 60)])
def test_ngram_groups_match_all_pairs(spark, seed, n, percent):
    texts = near_copies(random.Random(seed), families=40, singles=60) + ODD_TEXTS
    rows = ngram_groups(documents(spark, texts), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts, n, percent)
    assert len(rows) == len(texts)


def test_frequent_ngrams_are_joined_in_blocks(spark, monkeypatch):
    """With blocks of two rows, groups of copies with small changes fall into many blocks."""
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 2)
    same = [f"w{k}" for k in range(60)]
    texts = [" ".join([*same[:place], f"x{k}", *same[place:]]) for k in range(40) for place in [k * 7 % 60]]
    texts += ["", None, "w1 w2 w3 w4", " ".join(same), " ".join(same[:30])]
    rows = ngram_groups(documents(spark, texts), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts, 4, 85)


def test_one_document_stays_of_each_group(spark):
    docs = documents(spark, ["a b c d e f g", "A b c d e f g", None, "", "x", "x"], ids=[3, 2, 5, None, None, 9])
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, -1, 2, 5, 9]


def test_empty_tables(spark):
    docs = documents(spark, ["a"]).where("false")
    assert exact_dedup.copy_groups(docs).count() == 0
    assert exact_dedup.first_copies(docs).count() == 0
    assert ngram_groups(docs).count() == 0
    assert one_per_group(docs).count() == 0
