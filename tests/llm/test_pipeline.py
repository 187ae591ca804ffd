import os

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, base).collect(), docs.schema)
        assert docs.columns == columns and before / 2 < docs.count() <= before, name
        assert docs.select("doc_id").distinct().count() == docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_take_empty_tables(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").collect() == []


def test_documents_stay_when_none_names_its_language(spark):
    rows = [(1, "Some words", None), (2, "été", None), (3, "12 !", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_columns_of_any_name_and_texts_with_one_id_stay(spark, prose):
    """The names are those that the stages use for their own columns."""
    names = ["n_words", "kept", "script", "score", "lang_pred", "n_removed", "_id", "_version", "id"]
    texts = [prose(i, 80) for i in range(4)]
    shared = prose(50, 40)
    rows = [(i, t + " " + shared, "xx", *[f"{i}{n}" for n in names]) for i, t in zip((1, 2, 3, 3), texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    for stage in (corpus_pipeline.known_language, corpus_pipeline.one_of_each, corpus_pipeline.new_passages):
        found = stage(spark, docs, "").collect()
        assert sorted(r.doc_id for r in found) == [1, 2, 3, 3], stage
        assert all(r[n] == f"{r.doc_id}{n}" for r in found for n in names)
    assert sorted(len(r.text.split()) for r in found)[0] < 85
    assert corpus_pipeline.quality_rules(spark, docs, "").columns == docs.columns
