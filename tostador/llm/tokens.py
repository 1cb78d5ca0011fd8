"""Token ids of whole texts with a vocabulary file of the tokenizers library.

For tokenizers that split texts into words at white space and at the edge between letters and
punctuation, and treat each word alone. A word is encoded once per Python worker; its ids are then
copied to every place where it occurs. The result equals encoding each text as a whole.
"""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tostador.llm import words as W

CACHED_WORDS = 1_000_000
"""Distinct words a worker remembers before it starts anew."""


class WordEncoder:
    """Encodes columns of texts and remembers the ids of words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        normalizer = self.tokenizer.normalizer
        self.fold_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.letters = W.byte_class(ascii_words=string.ascii_letters)
        self.letters[128:] = False
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = np.zeros(256, bool)
        self.marks[[ord(c) for c in string.punctuation if c not in "'" + special]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begin, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _places(self, words: W.Words) -> np.ndarray:
        """For each word its place among the remembered words, after adding new ones."""
        hashes, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > CACHED_WORDS:
            self._forget()
        found = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        there = found < len(self.known)
        new[there] = self.known[found[there]] != hashes[there]
        if new.any():
            data = words.data.tobytes()
            spans = zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist(), strict=True)
            texts = [data[a:b].decode() for a, b in spans]
            made = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
            self.known = np.insert(self.known, found[new], hashes[new])
            self.place = np.insert(self.place, found[new], len(self.begin) - 1 + np.arange(len(made)))
            self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum([len(i) for i in made])])
            self.ids = np.concatenate([self.ids, np.array([x for i in made for x in i], np.uint32)])
            found = np.searchsorted(self.known, hashes)
        return self.place[found][back]

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by end_id, and where each text's ids begin."""
        data, rows = W.text_bytes(column)
        letter, mark = self.letters[data], self.marks[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = letter[1:] & mark[:-1] | mark[1:] & letter[:-1]
        words = W.hashed(data, rows, *W.runs(data, rows, W.NOT_SPACE[data], cut), self.fold_case)
        place = self._places(words) if len(words.starts) else np.zeros(0, np.int64)
        sizes = self.begin[place + 1] - self.begin[place]
        total = np.concatenate([[0], np.cumsum(sizes)])
        first = total[words.first] + np.arange(len(words.first))
        out = np.full(first[-1], end_id, np.uint32)
        text = np.repeat(np.arange(len(words.first) - 1), words.counts())
        shift = self.begin[place] - total[:-1]
        at = np.arange(total[-1])
        out[at + np.repeat(text, sizes)] = self.ids[at + np.repeat(shift, sizes)]
        return out, first


@lru_cache(1)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file; a worker keeps it for later tasks."""
    return WordEncoder(path)
