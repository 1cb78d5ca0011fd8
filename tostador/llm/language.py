"""Language of texts from piece probabilities, summed over all ways to cut words into pieces.

The pieces are those of a public sentencepiece vocabulary. Each language has a probability for every
piece. A word's probability in a language is the sum over all its segmentations, found by a forward
pass over its bytes; a text's is the product over its words. Expectation maximisation learns the
piece probabilities from about ``per_language`` documents of each language, smoothed by the pieces'
share in all of them.

Defined results: texts without a letter, or null, are ``und`` with score 0. Words of any length are scored
whole; those of more than ``LONGEST`` bytes teach nothing. Rows that repeat an id are judged one by one.
Documents without a language or an id teach nothing; without any teaching document every text is ``und``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tostador.llm import words as W

LONGEST = 40
"""Bytes up to which words are scored together."""

START = "▁".encode()
LETTERS = W.byte_class(ascii_words="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'")


def _codes(data: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Hashes of the 1, 2, ... bytes that end at each place."""
    own = data.astype(np.uint64) + np.uint64(1)
    code = np.zeros(len(data), np.uint64)
    for _ in range(longest):
        code = np.concatenate([np.zeros(1, np.uint64), code[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + own
        yield W.mix(code)


class Vocabulary:
    """Pieces by length, each length as sorted hashes with the pieces' numbers."""

    def __init__(self, pieces: list[bytes]):
        self.size, self.longest, self.tables = len(pieces), max(map(len, pieces)), []
        for length in range(1, self.longest + 1):
            own = [(k, p) for k, p in enumerate(pieces) if len(p) == length]
            data = np.frombuffer(b"".join(p for _, p in own), np.uint8)
            *_, code = _codes(data, length)
            code, numbers = code[length - 1 :: length], np.array([k for k, _ in own], np.int32)
            order = np.argsort(code)
            self.tables.append((code[order], numbers[order]))


class Lattice:
    """All pieces that occur in a list of words, by the position where they end."""

    def __init__(self, words: list[bytes], vocabulary: Vocabulary):
        self.sizes = np.array([len(START) + len(w) for w in words], np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.sizes + 1)]).astype(np.int64)
        data = np.frombuffer(b"".join(b"\0" + START + w for w in words), np.uint8)
        at = np.arange(len(data)) - np.repeat(self.first[:-1], self.sizes + 1)
        self.pieces = np.full((len(data), vocabulary.longest), -1, np.int32)
        for k, (code, (known, numbers)) in enumerate(zip(_codes(data, vocabulary.longest), vocabulary.tables, strict=True)):
            if len(known):
                place = np.flatnonzero(at > k)
                near = np.minimum(np.searchsorted(known, code[place]), len(known) - 1)
                self.pieces[place, k] = np.where(known[near] == code[place], numbers[near], -1)
        end, size = np.nonzero(self.pieces >= 0)
        start, home = end - size - 1, np.repeat(np.arange(len(words)), self.sizes + 1)[end]
        self.ahead = end, start, at[end], self.pieces[end, size]
        self.behind = start, end, (self.first[:-1] + self.sizes)[home] - start, self.pieces[end, size]

    def forward(self, chance: np.ndarray, backward: bool = False) -> np.ndarray:
        """Summed probability of reaching each position, or of finishing from it, per language."""
        out = np.zeros((len(self.pieces), chance.shape[1]))
        out[self.first[:-1] + (self.sizes if backward else 0)] = 1
        to, source, step, piece = self.behind if backward else self.ahead
        order = np.lexsort([to, step])  # a step only needs what earlier ones have reached
        edges = np.flatnonzero(np.diff(step[order], prepend=-1, append=-1))
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            own = order[low:high]
            first = np.flatnonzero(np.diff(to[own], prepend=-1))
            out[to[own[first]]] = np.add.reduceat(chance[piece[own]] * out[source[own]], first, axis=0)
        return out

    def long_word(self, chance: np.ndarray) -> np.ndarray:
        """Logarithm of the summed probability of a single word, kept in range at every byte."""
        width = self.pieces.shape[1]
        chance = np.append(chance, np.zeros((1, chance.shape[1])), axis=0)  # for places without a piece
        before, shift = np.zeros((width, chance.shape[1])), np.zeros(chance.shape[1])
        before[0] = 1
        for pieces in self.pieces[1:]:
            here = (chance[pieces] * before).sum(axis=0)
            top = np.where(here > 0, here, 1)
            before = np.roll(before, 1, axis=0) / top
            before[0] = here / top
            shift += np.log(top)
        return np.where(before[0] > 0, shift, np.log(1e-300))


@lru_cache(1)
def _pieces(path: str) -> Vocabulary:
    """The vocabulary file's pieces in lower case, with every single byte as a piece to fall back on."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {model.id_to_piece(k).lower().encode() for k in range(model.vocab_size()) if not model.is_control(k)}
    single = {bytes([b]) for b in range(256)}
    # A word has one start sign, so pieces with several, or with one inside, can never fit.
    return Vocabulary(sorted({t for t in texts if t and START not in t[1:]} | single))


def spelled(words: list[bytes], vocabulary: Vocabulary, chance: np.ndarray) -> np.ndarray:
    """Logarithm of each word's probability in each language, summed over all its segmentations."""
    out = np.zeros((len(words), chance.shape[1]))
    short = [k for k, w in enumerate(words) if len(w) <= LONGEST]
    lattice = Lattice([words[k] for k in short], vocabulary)
    out[short] = np.log(np.maximum(lattice.forward(chance)[lattice.first[:-1] + lattice.sizes], 1e-300))
    for k, word in enumerate(words):
        if len(word) > LONGEST:
            out[k] = Lattice([word], vocabulary).long_word(chance)
    return out


def learn(words: list[bytes], counts: np.ndarray, vocabulary: Vocabulary, rounds: int = 4) -> np.ndarray:
    """Piece probabilities per language from word counts (words by languages)."""
    lattice = Lattice(words, vocabulary)
    chance = np.full((vocabulary.size, counts.shape[1]), 1 / vocabulary.size)
    for _ in range(rounds):
        ahead, after = lattice.forward(chance), lattice.forward(chance, backward=True)
        whole = ahead[lattice.first[:-1] + lattice.sizes]
        weight = np.repeat(counts / np.maximum(whole, 1e-300), lattice.sizes + 1, axis=0)
        weight = np.concatenate([weight, np.zeros((len(ahead) - len(weight), counts.shape[1]))])
        uses = np.zeros_like(chance)
        for size in range(1, lattice.pieces.shape[1] + 1):
            at = np.flatnonzero(lattice.pieces[:, size - 1] >= 0)
            piece = lattice.pieces[at, size - 1]
            share = ahead[at - size] * chance[piece] * after[at] * weight[at]
            for language in range(counts.shape[1]):
                uses[:, language] += np.bincount(piece, share[:, language], len(chance))
        common = (uses.sum(axis=1, keepdims=True) + 0.01) / (uses.sum() + 0.01 * len(uses))
        chance = (uses + 200 * common) / (uses.sum(axis=0) + 200)
    return chance


def _words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for start, end in W.text_slices(batch["text"]):
            words = W.split(batch["text"][start:end], LETTERS)
            lang = np.repeat(languages.indices[start:end].to_numpy(), words.counts())
            for side in np.unique(lang).tolist():
                own = np.flatnonzero(lang == side)
                _, at, n = np.unique(words.hashes[own], return_index=True, return_counts=True)
                name = languages.dictionary[side].as_py()
                texts = pa.array(W.word_bytes(words, own[at]), pa.binary())
                yield pa.RecordBatch.from_pydict({"lang": [name] * len(n), "word": texts, "n": n})


def languages(docs: DataFrame, teachers: DataFrame, pieces: str, per_language: int = 200) -> DataFrame:
    """Rows (doc_id, lang_pred, score); ``teachers`` (doc_id, text, lang) may be learnt from."""
    teachers = teachers.where("lang is not null and text is not null and doc_id is not null")
    sizes = teachers.groupBy("lang").agg(F.count("*").alias("documents"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    counted = (
        teachers.select("doc_id", "text", "lang")
        .join(F.broadcast(sizes), "lang")
        .where(draw * F.col("documents") < per_language)
        .select("lang", "text")
        .mapInArrow(_words_by_language, "lang string, word binary, n bigint")
        .groupBy("word", "lang")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = sorted(set(counted["lang"].to_pylist()))
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("spoken"))
    if not names:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    counted = counted.filter(pc.less_equal(pc.binary_length(counted["word"]), LONGEST))
    texts = sorted(set(counted["word"].to_pylist()))
    place, column = {t: k for k, t in enumerate(texts)}, {n: k for k, n in enumerate(names)}
    counts = np.zeros((len(texts), len(names)))
    for word, lang, n in zip(*(counted[c].to_pylist() for c in ("word", "lang", "n")), strict=True):
        counts[place[word], column[lang]] = n
    chance = docs.sparkSession.sparkContext.broadcast(learn(texts, counts, _pieces(pieces)))

    key = uuid.uuid4().hex

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _pieces(pieces)

        def spell(words: list[bytes]) -> np.ndarray:
            return spelled(words, vocabulary, chance.value)

        memory = W.kept_memory(key, spell)
        for batch in batches:
            for start, end in W.text_slices(batch["text"]):
                words = W.split(batch["text"][start:end], LETTERS)
                total = W.sums(memory.rows(words), words.first)
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                spoken = batch["spoken"][start:end].to_numpy(zero_copy_only=False)
                best = [names[k] if s else "und" for k, s in zip(total.argmax(axis=1).tolist(), spoken, strict=True)]
                score = np.where(spoken, 1 / odds.sum(axis=1), 0.0)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch["doc_id"][start:end], "lang_pred": pa.array(best, pa.string()), "score": score}
                )

    schema = docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(judge, schema)
