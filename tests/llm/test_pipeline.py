"""Stages of the corpus pipeline on odd documents. All texts here are made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_stay_without_any_known_language(spark):
    texts = ["plain words", "\u4f60\u597d", "12 34 !", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"], r["lang"]) for r in got) == [(0, texts[0], None), (1, texts[1], None)]


def test_mix_takes_repeated_rows_and_rows_without_id_once_each(spark):
    rows = [(1, "a b c d", "x")] * 3 + [(None, "e f g", "x"), (None, "h i", "x"), (2, "j", "x"), (3, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text"))
    got = corpus_pipeline.mix_sources(spark, docs, "").collect()  # a single source is taken as it is
    assert sorted(r["text"] for r in got) == ["a b c d"] * 3 + ["e f g", "h i", "j"]


WORDS = "one two three four five six seven eight nine ten eleven twelve".split()


def odd_documents(spark):
    """Repeated rows, shared and missing ids, near copies, and columns named like those that stages add."""
    text = " ".join(WORDS * 3)
    rows = [(1, text)] * 3 + [(None, text + " more"), (None, "write to someone@mail.example.com"), (7, "other words"), (7, "again other words"), (8, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 2}", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    return docs.withColumns({c: F.concat(F.lit(c), F.coalesce("text", F.lit(""))) for c in (
        "base", "found", "score", "lang_pred", "_size", "_id", "_taken", "_words", "_row", "row_id", "other_columns", "component_id")})


def test_one_of_repeated_rows_stays(spark):
    docs = odd_documents(spark)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    texts = sorted(r["text"] or "-" for r in got.collect())
    assert len(texts) == 6 and sum(t.startswith("one two") for t in texts) == 1


def test_stages_keep_other_columns_and_take_empty_tables(spark):
    docs = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns, name
        for r in got.collect():
            assert r["score"] == "score" + r["base"].removeprefix("base") and r["_row"] == "_row" + r["found"].removeprefix("found"), name
        assert stage(spark, docs.limit(0), "").count() == 0, name
    assert corpus_pipeline.encode_documents(spark, docs, "").columns == ["doc_id", "source", "lang", "n_tokens", "token_ids"]


def test_whole_run(spark, tmp_path):
    odd_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in got} <= {1, 7, None} and all(len(r["token_ids"]) == 4 * r["n_tokens"] > 0 for r in got)
