import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        out = stage(spark, docs, sf0001)
        out.write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after <= before and len(after) > 0.6 * len(before)
        assert (docs.columns == columns) == (name != "tokens")
        if name != "near copies":
            assert len(before - after) <= 0.02 * len(before)
    assert corpus_pipeline.run(spark, sf0001).count() == docs.count()


def test_no_documents(spark, sf0001, tmp_path):
    empty = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_tokens_decode_to_their_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = corpus_pipeline.tokens(spark, docs, sf0001).collect()
    assert {r.doc_id: r.decoded for r in rows} == texts
