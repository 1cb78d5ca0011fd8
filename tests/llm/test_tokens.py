import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.helpers import ODD_TEXTS, documents, near_copies
from tostador.llm import packing, token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Texts made up to meet the edges of the word splitter.
EDGES = ["don't stop. rock'n'roll's,'s x's 'S", "a<|endoftext|>b <|startoftext|>", "–.«a».b", "éa.É,ß!ẞ 12.5a%b", "é. ́a  b c",
         "I'LL we'll ''ll .'s ,'re", "ΣΑΣ. ΣΑΣ", "İ.i̇ a​b a\x1cb \x85x"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    noise = ["".join(rng.choices("ab'sS.,!<|>é漢1 \n", k=rng.randint(0, 40))) for _ in range(300)]
    return ODD_TEXTS + EDGES + noise + near_copies(rng, 10, 10)


@pytest.fixture(scope="module")
def plain(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_files_give_back_the_ids_of_whole_texts(spark, texts, plain):
    rows = token_files.round_trip(documents(spark, texts), PATH, end_id=1).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, plain, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) + 1, crc([*ids, 1])), texts[row.doc_id]
        start += row.n_tokens


def test_single_documents_are_read_alone(spark, texts, plain, scratch):
    files = token_files.write_tokens(documents(spark, texts), PATH, folder=scratch).collect()
    wanted = [3, 17, 40]
    found = {i: ids.tolist() for f in files for i, ids in token_files.read_documents(f.path, wanted)}
    assert found == {k: [*plain[k], 1] for k in wanted}


def test_a_damaged_frame_is_reported(spark, scratch):
    path = token_files.write_tokens(documents(spark, ["some words here"]), PATH, folder=scratch).first().path
    data = bytearray(open(path, "rb").read())
    data[8] ^= 1
    open(path, "wb").write(data)
    with pytest.raises(Exception, match="damaged|decompress"):
        list(token_files.read_documents(path))


def test_packed_pieces_hold_every_id_once(spark, texts, plain):
    size = 64
    parts = packing.pieces(documents(spark, texts), PATH, size, end_id=0)
    rows = packing.pack(parts, size).collect()
    by_document, sequences = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc_id, ids in enumerate(plain):
        own = sorted(by_document[doc_id], key=lambda r: r.piece)
        assert b"".join(bytes(r.ids) for r in own) == np.array([*ids, 0], "<u4").tobytes()
        assert [(r.piece, r.start) for r in own] == [(k, k * size) for k in range(len(own))]
        assert all(r.length == size for r in own[:-1])
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= size


def test_exchanges_save_sequences():
    rng = np.random.default_rng(1)
    saved = 0
    for _ in range(60):
        lengths = rng.integers(25, 45, 90)
        bins = packing.best_fit(lengths, 100)
        better = packing.exchange(bins, lengths, 100)
        assert sorted(i for b in better for i in b) == list(range(90))
        assert all(lengths[b].sum() <= 100 for b in better)
        assert len(better) <= len(bins)
        saved += len(bins) - len(better)
    assert saved > 0


def test_sequences_of_many_short_pieces_are_emptied():
    # 50 pieces of 2 and one of 1 fill no gap of 3 alone; two of them for one of 1 do.
    lengths = np.array([97] * 34 + [1] * 34 + [2] * 51)
    bins = [[k, 34 + k] for k in range(34)] + [list(range(68, 119))[:50]] + [[118]]
    assert sum(len(b) for b in bins) == len(lengths)
    better = packing.exchange(bins, lengths, 100)
    assert sorted(i for b in better for i in b) == list(range(len(lengths)))
    assert len(better) == -(-int(lengths.sum()) // 100)


def test_words_with_equal_letter_counts_keep_their_own_ids(spark):
    word = "a"
    for _ in range(10):  # each half is the other with a and b swapped
        word += word.translate(str.maketrans("ab", "ba"))
    texts = [word, word.translate(str.maketrans("ab", "ba"))]
    tokenizer = Tokenizer.from_file(PATH)
    rows = token_files.round_trip(documents(spark, texts), PATH, end_id=1).orderBy("doc_id").collect()
    assert [r.ids_crc32 for r in rows] == [crc([*tokenizer.encode(t, add_special_tokens=False).ids, 1]) for t in texts]


def test_rows_without_ids_and_empty_tables(spark):
    docs = documents(spark, ["a", "b", None], ids=[None, 4, 4])
    assert token_files.round_trip(docs, PATH).count() == 3
    assert packing.pack(packing.pieces(docs, PATH)).count() == 3
    assert token_files.round_trip(docs.where("false"), PATH).count() == 0
    assert packing.pack(packing.pieces(docs.where("false"), PATH)).count() == 0
