"""The stages of the corpus pipeline one after the other."""

import corpus_pipeline


def test_stages_keep_columns_and_handle_odd_rows(odd_documents, tmp_path, spark):
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd_documents.columns, name
    assert sorted(r.doc_id for r in docs.collect()) == [1, 8]  # 8 and 10 lost their only line, close to that of 1, and of equal empty texts the smaller id stays
    odd_documents.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_one_of_several_equal_rows_stays_whole(spark, tmp_path):
    text, other = (" ".join(f"{w}{i}" for i in range(80)) for w in ("word", "other"))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, other, "a"), (2, "short " + text[:300], "a")], "doc_id long, text string, source string")
    assert sorted(r.text for r in corpus_pipeline.near_copies(spark, docs, str(tmp_path)).collect()) == sorted([text, other, "short " + text[:300]])
    whole = docs.where("text NOT LIKE 'short%'")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        whole = stage(spark, whole, str(tmp_path))
    assert sorted(r.text for r in whole.where("text != ''").collect()) == sorted([text, other])


def test_rows_of_one_id_lose_only_their_own_passages(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, "a few words"), (1, f"{text} end"), (2, text)], "doc_id long, text string")
    assert sorted(r.text for r in corpus_pipeline.repeated_text(spark, docs, str(tmp_path)).collect()) == ["", "a few words", "end"]


def test_quality_judges_each_row_whatever_its_id(spark, tmp_path):
    good = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(None, good, "a"), (1, good, "a"), (1, "too short", "a"), (None, "too short", "a")], "doc_id long, text string, source string")
    kept = corpus_pipeline.quality(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, good), (1, good)]
