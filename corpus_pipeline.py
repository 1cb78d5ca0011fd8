"""Cleans a corpus and packs it into training sequences, one stage after another.

Null and empty texts are copies of one another, so one of them stays and is packed as a single end id. Rows that
repeat an id are judged one by one, except that near duplicates count them as one document. Documents without an
id pass all stages on their text alone. An empty table gives an empty result; all columns pass every filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tostador.llm.decontamination import without_benchmark
from tostador.llm.exact_dedup import first_copies
from tostador.llm.ngram_join import one_per_group
from tostador.llm.packing import pack, pieces
from tostador.llm.storage import stored
from tostador.llm.toxicity import toxicity_score

SEQUENCE, END_ID = 2048, 0
TOXIC = 0.3
"""Probability from which a document is rejected as toxic."""


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity limit; the table ``labels`` teaches the model."""
    score = toxicity_score(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score("text") < TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts share at least 80 % of their 5-word sequences."""
    return one_per_group(docs, n=5, percent=80)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of an item of the table ``benchmark``."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(pieces(docs, tokenizer, SEQUENCE, END_ID), SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
