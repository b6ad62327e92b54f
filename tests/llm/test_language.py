from pyspark.sql import functions as F

from shelfwatch.llm.language import UNKNOWN, document_languages, identify, train


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = document_languages(spark, sf001).join(docs.select("doc_id", "lang", "text"), "doc_id").where("held_out")
    long = found.where(F.length("text") >= 100)
    assert long.count() > 150
    assert long.where("lang = lang_pred").count() / long.count() > 0.97
    assert found.where("score < 0 or score > 1").count() == 0


def test_odd_texts_and_clashing_columns(spark):
    rows = [(1, "the cat and the dog", "en", 9.0), (2, "der hund und die katze", "de", 9.0), (3, None, "en", 9.0),
            (4, "12 + 34", None, 9.0), (4, "12 + 34", None, 9.0), (5, "und der " * 60000, None, 9.0), (None, "the and", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = train(docs, "text", "lang", "doc_id")
    out = identify(docs, model)
    assert out.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert sorted((r.doc_id or 0, r.lang_pred) for r in out.collect()) == [
        (0, "en"), (1, "en"), (2, "de"), (3, UNKNOWN), (4, UNKNOWN), (4, UNKNOWN), (5, "de")]
    nothing = train(docs.limit(0), "text", "lang", "doc_id")
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {UNKNOWN}
    assert identify(docs.limit(0), model).count() == 0
