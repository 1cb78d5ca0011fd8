import os
import random

import numpy as np
import pyarrow as pa

from tests.llm.helpers import ODD_TEXTS, documents, random_words
from tostador.llm import decontamination, language, quality, toxicity, words

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_word_hashes_follow_the_words():
    texts = ["The cat  sat", "the CAT", None, "", "é cat\x0bsat the cat"]
    split = words.split(pa.array(texts))
    spelled = [w for t in texts for w in (t or "").lower().replace("\x0b", " ").split(" ") if w]
    assert split.counts().tolist() == [3, 2, 0, 0, 5]
    assert len(set(zip(spelled, split.hashes.tolist(), strict=True))) == len(set(spelled))
    pairs, first = words.shingles(split, 2)
    assert np.diff(first).tolist() == [2, 1, 0, 0, 4] and pairs[0] == pairs[2] == pairs[6]


def test_edited_benchmark_passages_are_found_and_others_are_not(spark):
    rng = random.Random(1)
    items = [random_words(rng, 40, 5000) for _ in range(6)]
    texts, expected = [], set()
    for k, item in enumerate(items * 3):
        edited = [w if rng.random() > 0.12 * (k // 6) else "changed" for w in item]
        texts.append(" ".join(random_words(rng, 200, 5000) + edited + random_words(rng, 50, 5000)))
        expected.add((k, k % 6))
    texts += [" ".join(random_words(rng, 300, 5000)) for _ in range(20)] + ODD_TEXTS
    held = [(k, " ".join(w)) for k, w in enumerate(items)] + [(7, None), (8, ""), (9, "too short")]
    table = spark.createDataFrame(held, "item_id long, text string")
    docs = documents(spark, texts)
    rows = decontamination.benchmark_matches(docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == expected
    assert all(abs(r.first_word - 200) < 4 and abs(r.last_word - 239) < 4 for r in rows)
    clean = decontamination.without_benchmark(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {k for k, _ in expected}
    assert decontamination.without_benchmark(docs, table.where("false")).count() == len(texts)
    assert decontamination.benchmark_matches(docs.where("false"), table).count() == 0


def test_an_edited_item_is_found_however_many_texts_repeat_it(spark):
    rng = random.Random(5)
    item = [f"q{k}" for k in range(40)]
    edited = [w if k not in (7, 15, 23, 31) else "changed" for k, w in enumerate(item)]
    texts = [" ".join(random_words(rng, 60) + edited + random_words(rng, 20)) for _ in range(50)]
    texts += [" ".join(edited + ["between"] + item), "q0 q1 q2 " + " ".join(random_words(rng, 60))]
    docs, table = documents(spark, texts), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = decontamination.benchmark_matches(docs, table).collect()
    found = sorted((r.doc_id, r.first_word, r.last_word) for r in rows)
    assert found == [(k, 60, 99) for k in range(50)] + [(50, 0, 39), (50, 41, 80)]
    assert [r.doc_id for r in decontamination.without_benchmark(docs, table).collect()] == [51]


def test_short_items_are_found_by_their_whole_sequence(spark):
    items = [(1, "Who wrote Faust?"), (2, "capital of Peru"), (3, "yes"), (4, "?"), (5, "who wrote faust")]
    texts = ["They asked who wrote FAUST, and who wrote Faust.", "who wrote a Faust", "Yes", "the capital of Peru", "wrote faust", None]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.benchmark_matches(documents(spark, texts), table).collect()
    found = sorted((r.doc_id, r.item_id, r.first_word, r.last_word) for r in rows)
    assert found == [(0, 1, 2, 4), (0, 1, 6, 8), (0, 5, 2, 4), (0, 5, 6, 8), (2, 3, 0, 0), (3, 2, 1, 3)]
    assert {r.score for r in rows} == {1.0}


def test_short_items_are_found_with_one_word_changed(spark):
    table = spark.createDataFrame([(1, "what is the capital city of Peru")], "item_id long, text string")
    texts = ["so what was the capital city of Peru then", "the capital city was large", "what is the matter"]
    rows = decontamination.benchmark_matches(documents(spark, texts), table).collect()
    assert [(r.doc_id, r.item_id) for r in rows] == [(0, 1)]


def test_matches_equal_an_alignment_of_every_text_with_every_item(spark):
    rng = random.Random(12)
    phrase = "which of the following is the best answer to".split()
    items = [phrase + random_words(rng, rng.randint(20, 40), 3000) for _ in range(60)]
    texts = []
    for k in range(150):
        copy = [w if rng.random() > 0.25 else f"x{rng.randrange(99)}" for w in items[k % 60]]
        texts.append(random_words(rng, rng.randint(0, 80), 3000) + (copy if k % 3 else phrase) + random_words(rng, 30, 3000))
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    rows = decontamination.benchmark_matches(documents(spark, [" ".join(t) for t in texts]), table).collect()
    number = {w: k for k, w in enumerate(sorted({w for t in texts + items for w in t}))}
    spelled = lambda words: np.array([number[w] for w in words])
    expected = {(i, k) for i, t in enumerate(texts) for k, w in enumerate(items)
                if decontamination.align(spelled(w), spelled(t))[0] >= 0.4}
    assert {(r.doc_id, r.item_id) for r in rows} == expected and len(expected) > 80


def test_a_phrase_that_many_items_share_is_no_common_seed(spark):
    rng = random.Random(13)
    phrase = "which of the following".split()
    items = [(k, " ".join(random_words(rng, 8, 9000) + phrase + random_words(rng, 20, 9000))) for k in range(400)]
    table = spark.createDataFrame(items, "item_id long, text string")
    read = table.mapInArrow(decontamination._item_words, "item_id long, words array<long>, grams array<long>")
    seeds = decontamination._seeds(read.withColumnRenamed("item_id", "item"))
    assert seeds.groupBy("gram").count().where(f"count > {decontamination.FEW}").isEmpty()
    assert seeds.groupBy("item").count().where("count < 20").isEmpty()


def test_alignment_equals_a_cell_by_cell_table():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(0, 20))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = max(0, table[i, j] + (2 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert decontamination.align(a, b)[0] == table.max() / (2 * len(a))


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(7)
    # "grumbleface" and "snotwad" are insults made up for this test.
    texts = [" ".join(rng.sample(["grumbleface", "snotwads"] * (k % 4 == 0) + random_words(rng, 60), 50)) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    docs = documents(spark, texts + ODD_TEXTS)
    rows = {r.doc.doc_id: r.score for r in toxicity.toxicity(docs, labels).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in rows.values())
    right = [(rows[k] >= 0.3) == ("grumble" in texts[k] or "snotwad" in texts[k]) for k in range(300, 400)]
    assert sum(right) >= 95
    assert max(r.score for r in toxicity.toxicity(docs, labels.where("false")).collect()) < 1e-9
    assert toxicity.toxicity(docs.where("false"), labels).count() == 0


def test_few_toxic_labels_do_not_reject_ordinary_texts(spark):
    rng = random.Random(11)
    # "grumbleface" is an insult made up for this test.
    texts = [" ".join(["grumbleface"] * 5 * (k < 20) + random_words(rng, 40)) for k in range(120)]
    docs = documents(spark, texts)
    for toxic in ([0, 1], [2, 3], [4, 5, 6], [7, 8, 9, 5000, 5001]):
        labels = spark.createDataFrame([(k, 1) for k in toxic] + [(k, 0) for k in range(20, 80)], "doc_id long, toxic int")
        rows = {r.doc.doc_id: r.score for r in toxicity.toxicity(docs, labels).collect()}
        assert sum(rows[k] >= 0.3 for k in range(80, 120)) <= 2
        assert all(rows[k] >= 0.3 for k in range(10, 20))
    one = spark.createDataFrame([(0, 1), (5000, 1), (5001, 1)] + [(k, 0) for k in range(20, 29)], "doc_id long, toxic int")
    assert all(abs(r.score - 0.1) < 1e-9 for r in toxicity.toxicity(docs, one).collect())


def test_poor_texts_are_told_apart(spark):
    rng = random.Random(8)
    texts = [(" ### " if k % 3 == 0 else " ").join(random_words(rng, rng.randint(5, 80))) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(None, 1)], "doc_id long, quality int")
    docs = documents(spark, texts + ODD_TEXTS)
    rows = {r.doc_id: r.score for r in quality.quality(docs, labels).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in rows.values())
    assert all((rows[k] >= 0.3) == (k % 3 > 0) for k in range(200, 300))
    assert quality.quality(docs.where("false"), labels).count() == 0
    assert {r.score for r in quality.quality(docs, labels.where("false")).collect()} == {0.0}


def test_quality_equals_the_densities_of_two_gaussians(spark):
    rng = random.Random(14)
    texts = [(" # " if k % 3 == 0 else ", ").join(random_words(rng, rng.randint(1, 80))) for k in range(240)]
    good = np.array([k % 3 > 0 if k % 7 else k % 3 == 0 for k in range(240)])
    labels = spark.createDataFrame([(k, int(g)) for k, g in enumerate(good)], "doc_id long, quality int")
    x = quality.vectors(pa.array(texts))
    sides = [x[~good], x[good]]
    own = [np.cov(side.T, bias=True) for side in sides]
    common = sum(len(side) * c for side, c in zip(sides, own)) / len(x)
    common = 0.9 * common + np.diag(0.1 * np.diag(common) + 1e-4)
    density = []
    for side, covariance in zip(sides, own):
        part = max(0.1, x.shape[1] / (x.shape[1] + len(side)))
        mixed = (1 - part) * covariance + part * common
        away = x - side.mean(axis=0)
        distance = np.einsum("ki,ij,kj->k", away, np.linalg.inv(mixed), away)
        density.append(len(side) * np.exp(-distance / 2) / np.sqrt(np.linalg.det(mixed)))
    expected = density[1] / (density[0] + density[1])
    rows = {r.doc_id: r.score for r in quality.quality(documents(spark, texts), labels).collect()}
    assert np.allclose([rows[k] for k in range(240)], expected, atol=1e-6)


def test_forward_pass_sums_all_segmentations():
    pieces = {b: k for k, b in enumerate([language.START, language.START + b"a", b"a", b"b", b"ab", b"aba", b"ba"])}
    chance = np.random.default_rng(1).random((len(pieces), 2))

    def total(text):
        ways = [np.ones(2)]
        for end in range(1, len(text) + 1):
            ways.append(sum(chance[k] * ways[end - len(p)] for p, k in pieces.items() if text[:end].endswith(p)))
        return ways[-1]

    held = [b"a", b"abab", b"bbaaba", b"abba" * 30, b"b" * 41]
    found = language.spelled(held, language.Vocabulary(list(pieces)), chance)
    assert np.allclose(found, np.log([total(language.START + w) for w in held]))


def test_languages_are_told_apart(spark):
    rng = random.Random(9)
    vocabularies = {"en": "the of and house water which".split(), "de": "der und nicht straße haus über".split()}
    rows = [(k, " ".join(rng.choices(v, k=6)), lang) for k in range(60) for lang, v in [rng.choice([*vocabularies.items()])]]
    rows += [(100 + k, t, None) for k, t in enumerate([*ODD_TEXTS, "12 34", "…"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    found = {r.doc_id: r for r in language.languages(docs, docs.where("doc_id < 40"), PIECES).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows[:60])
    for k, text, _ in rows[60:]:
        assert (found[k].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    assert {r.lang_pred for r in language.languages(docs, docs.where("false"), PIECES).collect()} == {"und"}
    assert language.languages(docs.where("false"), docs, PIECES).count() == 0
