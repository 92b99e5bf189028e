"""Every stage of the corpus pipeline on odd rows.  All texts are made up."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "seven grey boats went round the long pier before the rain came"


def words(seed, n=80):
    r = random.Random(seed)
    return " ".join(f"{r.choice(['sea', 'hill', 'road', 'town', 'wood'])}{r.randint(0, 99)}" for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with the tables that the stages read beside the documents."""
    root = str(tmp_path_factory.mktemp("tables"))
    texts = [(i, words(i), 1) if i % 2 else (i, "buy $$$ now!!! " * 30, 0) for i in range(100, 160)]
    texts += [(1, words(1), None), (2, words(1), 1), (2, words(1), 1), (3, f"{words(3)} {PASSAGE} {words(4)}", 1)]
    texts += [(4, f"{words(5)} write to ann@mail.example now", 1), (5, None, None), (6, "", None), (7, " \n", None)]
    texts += [(None, words(8), None), (8, words(9, 60_000), None)]
    docs = spark.createDataFrame([(k, t, None, "s", len(t or "")) for k, t, _ in texts], DOCS)
    docs.write.parquet(f"{root}/documents.parquet")
    labels = spark.createDataFrame([(k, label, 0, "x") for k, _, label in texts], "doc_id long, quality int, toxic int, text string")
    labels.write.parquet(f"{root}/labels.parquet")
    bench = spark.createDataFrame([(1, PASSAGE), (2, None), (None, "x")], "item_id long, text string")
    bench.write.parquet(f"{root}/benchmark.parquet")
    return root


def stage_names():
    return [pytest.param(f, id=name) for name, f in corpus_pipeline.STAGES]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a model file")
@pytest.mark.parametrize("stage", stage_names())
def test_stages_take_empty_tables_and_more_columns(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert stage(spark, docs.limit(0), folder).isEmpty()
    more = {"repeat": F.lit(5), "quality": F.lit("q"), "key": F.lit("k"), "item_id": F.lit(9), "hash": F.lit("h")}
    got = stage(spark, docs.withColumns(more), folder)
    plain = stage(spark, docs, folder)
    assert set(got.columns) == set(plain.columns) | set(more)
    assert {tuple(row) for row in got.select(*more).distinct().collect()} == {(5, "q", "k", 9, "h")}
    assert got.select("doc_id").exceptAll(plain.select("doc_id")).isEmpty() and got.count() == plain.count()


def test_stages_keep_clean_documents_and_drop_the_others(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda frame: sorted(row.doc_id or 0 for row in frame.select("doc_id").collect())
    good = ids(corpus_pipeline.keep_good(spark, docs, folder))
    assert {i for i in good if i > 99} == set(range(101, 160, 2))
    first = ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder))
    assert [i for i in first if i < 99] == [0, 1, 3, 4, 5, 8]
    assert set(ids(docs)) - set(ids(corpus_pipeline.drop_benchmark_texts(spark, docs, folder))) == {3}
    masked = corpus_pipeline.mask_personal_data(spark, docs, folder)
    assert masked.count() == docs.count() and masked.where("text like '%write to <EMAIL> now'").count() == 1
    assert masked.where("n_chars != length(text)").isEmpty() and masked.where("text is null").count() == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a model file")
def test_whole_pipeline(spark, folder):
    done = corpus_pipeline.run(spark, folder)
    kept = {row.doc_id: row for row in done.collect()}
    assert set(range(101, 160, 2)) < set(kept) and not {2, 3} & set(kept)
    assert all(row.n_tokens == len(row.token_ids) and row.same_as_library for row in kept.values())
