"""The text jobs over a folder of Parquet tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tostador.llm import decontamination, exact_dedup, license_scan, ngram_join, packing, token_files, url_filter
from tostador.llm import language as spoken
from tostador.llm import quality as text_quality
from tostador.llm import toxicity as toxic_texts
from tostador.llm.token_counts import token_counts
from tostador.llm.vector_codes import vector_codes

WORD_TOKENIZER, PIECES = "word_bpe_49k.json", "piece_bpe_32k.model"


URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(doc_id: str, parts: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo parts."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts, F.lit(-1))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in the documents, with their place and similarity."""
    return decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return exact_dedup.copy_groups(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word sequences."""
    return ngram_join.ngram_groups(_table(spark, folder, "documents"), n=4, percent=85)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from three of four label folds."""
    labels = _table(spark, folder, "labels").where(_remainder("doc_id", 4) != 2)
    scored = toxic_texts.toxicity(_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select(
        "doc.doc_id",
        (_remainder("doc.doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document in the written token files."""
    return token_files.round_trip(_table(spark, folder, "documents"), _vocabulary(WORD_TOKENIZER), end_id=1)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    parts = packing.pieces(_table(spark, folder, "documents"), _vocabulary(WORD_TOKENIZER), length=2048, end_id=0)
    return packing.pack(parts.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), size=2048)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four of five label folds."""
    labels = _table(spark, folder, "labels").where(_remainder("doc_id", 5) != 0)
    return text_quality.quality(_table(spark, folder, "documents"), labels).select(
        "doc_id",
        (_remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two of three folds."""
    docs = _table(spark, folder, "documents")
    teachers = docs.where(_remainder("doc_id", 3) != 1)
    return spoken.languages(docs, teachers, _vocabulary(PIECES)).select(
        "doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow or block, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.licenses(_table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every embedding, with its error and that of its label."""
    return vector_codes(_table(spark, folder, "embeddings"), "vec_id", "embedding", "label", parts=4, rounds=4)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counted = token_counts(_table(spark, folder, "documents"), _vocabulary(PIECES))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)
