"""The corpus pipeline keeps clean documents, takes decisions into effect and packs what is left."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_remove_what_they_reject(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    # Made-up rows: no letters, no id, a copy of another document, a repeated row, odd nulls.
    first = docs.orderBy("doc_id").first()
    extra = spark.createDataFrame([(10**6, "123 !!", None, None, 3), (10**6 + 1, first.text, None, None, None),
                                   (None, "no id here but words of its own", "en", "src1", 1), tuple(first),
                                   (first.doc_id, "another text under an id that is taken", "en", "src1", 1)], docs.schema)
    docs = docs.union(extra).selectExpr("*", "1 as label", "2 as times")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        if name != "packing":
            assert after.columns == docs.columns
            rows = after.select("doc_id", "text").collect()
            seen[name] = {r.doc_id for r in rows}
            if name == "near-duplicates":
                assert [r.text for r in rows].count(first.text) <= 1
            if name != "source mix":  # which may take no copy of a document
                assert {"no id here but words of its own", "another text under an id that is taken"} <= {r.text for r in rows}
        docs = after
    assert 10**6 not in seen["known languages"]
    assert 10**6 + 1 in seen["known languages"]
    assert len(seen["source mix"]) > 50 and docs.count() > 0


def test_an_empty_corpus_gives_an_empty_result(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
    assert docs.count() == 0


def test_a_corpus_without_labels_is_kept(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).selectExpr("doc_id", "text", "string(null) lang", "source", "n_chars")
    assert corpus_pipeline.keep_known_languages(spark, docs, folder).count() == docs.where(r"text rlike '\\p{L}'").count() > 0
