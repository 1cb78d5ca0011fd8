import os
import random

import pytest
import sentencepiece

from tests.llm.helpers import ODD_TEXTS, documents, near_copies
from tostador.llm.token_counts import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Texts made up to meet the edges of the splitter.
EDGES = ["  a", "a  ", " ", "▁", "▁ a▁▁b ▁", "a\n  b\t\tc\n", "<s>x</s><unk>", "<0x0A>", "é́ １ﬁ　x\xa0y", "\r\n\r\n", "don't 12345 C++", "a" * 5000, " " * 999]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    noise = ["".join(rng.choices("ab 's\n\t▁.,<s>é漢1  \r", k=rng.randint(0, 60))) for _ in range(400)]
    return ODD_TEXTS + EDGES + noise + near_copies(rng, 10, 10)


@pytest.mark.parametrize("frequent", [0, 300, 1 << 20])
def test_counts_equal_those_of_the_library(spark, texts, frequent):
    model = sentencepiece.SentencePieceProcessor(model_file=PATH)
    rows = token_counts(documents(spark, texts), PATH, frequent).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert (row.n_bytes, row.n_tokens) == (len((text or "").encode()), len(model.encode(text or ""))), text


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b", "a b", "c", None], ids=[None, 4, 4, 4])
    for frequent in (0, 100):
        assert sorted(r.n_tokens for r in token_counts(docs, PATH, frequent).collect()) == [0, 1, 2, 2]
    assert token_counts(docs.where("false"), PATH).collect() == []
