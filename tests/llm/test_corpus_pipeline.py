"""Stages of the corpus pipeline on rows with missing and repeated ids, and with columns of any name."""

from pyspark.sql import functions as F

import corpus_pipeline

#: Invented texts that share no run of words.
RIVER = "the long river runs past nine old mills before it meets the sea"
BREAD = "fresh bread needs flour and water with some salt plus a warm oven"
CLOCK = "every clock in this tower shows another hour when noon bells ring"


def kept(docs):
    return sorted((tuple(r) for r in docs.collect()), key=str)


def test_one_row_of_each_group_stays(spark):
    rows = [(1, RIVER), (1, RIVER), (2, RIVER), (None, RIVER), (2, BREAD), (None, CLOCK), (None, CLOCK)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert kept(corpus_pipeline.keep_one_of_each_group(spark, docs, "")) == sorted(
        [(1, RIVER), (2, BREAD), (None, CLOCK)], key=str)


def test_rows_that_hold_an_item_go(spark, scratch):
    spark.createDataFrame([(1, BREAD)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, BREAD), (1, f"so {BREAD}"), (1, RIVER), (None, CLOCK)], "doc_id long, text string")
    assert kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)) == sorted([(1, RIVER), (None, CLOCK)], key=str)


def test_stages_keep_columns_of_any_name(spark, scratch):
    texts = [RIVER, BREAD, CLOCK, f"{RIVER} mail a@b.cd"]
    clash = {"row": 1, "score": 2, "_id": 3, "_source": 4, "doc": 5, "tokens": 6, "text_key": 7}
    docs = spark.createDataFrame([(i, t, "s", len(t), *clash.values()) for i, t in enumerate(texts)],
                                 f"doc_id long, text string, source string, n_chars long, {', '.join(f'{c} long' for c in clash)}")
    spark.createDataFrame([(1, BREAD)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = {"quality": {0, 1, 2, 3}, "near duplicates": {0, 1, 2, 3}, "benchmark leaks": {0, 2, 3}, "personal data": {0, 1, 2, 3}}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        assert result.columns[: len(docs.columns)] == docs.columns and (name == "mixture" or result.columns == docs.columns)
        rows = result.collect()
        assert {r[4:11] for r in rows} == {tuple(clash.values())}
        assert name == "mixture" or {r.doc_id for r in rows} == left[name]
        assert stage(spark, docs.limit(0), scratch).count() == 0


def test_whole_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.01"
    trained = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert trained.columns == [*docs.columns, "mix_place", "mix_epoch", "mix_tokens"]
    kept = trained.select("doc_id").distinct()
    assert 0.4 * docs.count() < kept.count() < docs.count() and kept.join(docs, "doc_id", "left_anti").isEmpty()
    assert trained.where(F.col("text").rlike(r"[a-z0-9]@[a-z0-9]+[.][a-z]")).isEmpty()
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(docs, "doc_id")
    bad, bad_kept = (labels.where("quality = 0").join(kept, "doc_id", how).count() for how in ("left_anti", "left_semi"))
    assert bad > bad_kept
