"""The corpus pipeline and the registered folds on a small corpus made up for the test."""

import random

import pytest

import corpus_pipeline
from tests.llm.helpers import documents, random_words
from tostador.llm import queries

BENCHMARK = " ".join(f"q{k}" for k in range(40))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts, toxic ones, copies, edited copies, a leaked benchmark item, null and empty texts."""
    rng = random.Random(21)
    clean = [" ".join(random_words(rng, 120, 5000)) for _ in range(120)]
    toxic = [" ".join(random_words(rng, 60, 5000) + ["grobbelskunk", "flarnzit"] * 8) for _ in range(60)]
    texts = clean + toxic
    texts += [clean[0], clean[0].replace(" ", "\n"), clean[1] + " end", BENCHMARK + " " + clean[2][:80], None, "", "  "]
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, int(k >= 120)) for k in range(180) if k % 6] + [(999, 0, 1), (5, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, BENCHMARK), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_away_what_it_is_for(spark, folder):
    found = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert found == set(range(120)) | {184, 186}  # null and empty are copies; a blank text is one space


def test_filtering_stages_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_folds_are_held_out(spark, folder):
    rows = queries.toxic_documents(spark, folder).collect()
    assert len(rows) == 187 and {r.held_out for r in rows} == {True, False}
    assert all(r.predicted == int(r.score >= 0.3) for r in rows)
    toxic = {r.doc_id for r in rows if r.predicted}
    assert toxic == set(range(120, 180))
