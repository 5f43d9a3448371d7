from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import CLASHING, table, texts


def test_stages_keep_columns_and_apply_their_decisions(spark):
    # Made-up address that the pipeline must mask.
    rows = [*texts(), "write to a.b@example.org now", "12 34", *["some text that comes twice"] * 2]
    docs = table(spark, rows).selectExpr("*", "cast(length(text) as long) as n_chars", "'en' as lang", "'s' as source").cache()
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "").cache()
        assert result.columns == docs.columns
        seen[name] = result.count()
        docs = result
    texts_left = [r.text for r in docs.select("text").collect()]
    assert len(rows) > seen["languages"] > seen["exact duplicates"] > seen["near duplicates"] == seen["private data"]
    assert texts_left.count("some text that comes twice") == 1 and "write to <email> now" in texts_left and "12 34" not in texts_left
    assert docs.where("n_chars != length(text)").count() == 0 and set(CLASHING) <= set(docs.columns)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_run_reads_the_documents_table(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).where("offset + length > 4096").count() == 0


def test_texts_with_four_fifths_in_common_count_as_similar(spark):
    words = [f"w{i}" for i in range(104)]
    # Of 100 five-word runs each, 90 are shared (0.82), and 85 (0.74).
    rows = [" ".join(words), " ".join([*words[:94], *"abcdefghij"]), " ".join([*(f"v{i}" for i in range(15)), *words[15:]])]
    kept = corpus_pipeline.keep_one_of_similar_texts(spark, table(spark, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == [5, 11]


def test_missing_languages_are_filled_in(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where(F.length("text") > 500)
    unnamed = docs.withColumn("lang", F.when(F.col("doc_id") % 3 != 0, F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(spark, unnamed.union(unnamed), "")
    assert kept.columns == docs.columns and kept.count() == 2 * docs.count()
    named = kept.distinct().where("doc_id % 3 = 0").join(docs.selectExpr("doc_id", "lang AS given"), "doc_id").where("given is not null").collect()
    assert named and sum(r.lang == r.given for r in named) > 0.95 * len(named)


def test_texts_without_known_languages_stay(spark):
    docs = table(spark, ["some words", "é", "日本", "12 + 34", " ", None]).selectExpr("*", "cast(null as string) as lang")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [5, 8, 11]
