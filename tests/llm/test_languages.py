import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from loomrec.llm.languages import fit_languages, identify_languages, mixtures
from loomrec.llm.jobs import languages_job
from tests.llm.corpus import by_id, table, texts


def documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    return docs, F.pmod("doc_id", F.lit(4)) == 2


def test_held_out_accuracy_and_mixtures(spark, data_root):
    docs, held_out = documents(spark, data_root)
    model = fit_languages(docs.where(~held_out))
    named = identify_languages(docs, model).join(docs.where(held_out).select("doc_id", "lang"), "doc_id")
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    long = {r.lang: r.text for r in docs.where(held_out & (F.length("text") > 2000)).select("lang", "text").collect()}
    shares = mixtures([f"{long['en'][:2000]} {long['fr'][:1000]}".encode(), long["de"].encode()], model)
    assert [set(np.array(model.languages)[s > 0.1]) for s in shares] == [{"en", "fr"}, {"de"}]
    assert 0.2 < shares[0][model.languages.index("fr")] < 0.45

    # No number of languages is too many, if each has a good share.
    mixed = mixtures([" ".join(long[c][:3000] for c in sorted(long)).encode()], model)[0]
    assert len(long) > 3 and set(np.array(model.languages)[mixed > 0.1]) == set(long)


def test_rare_languages_are_learned_whole(spark):
    """Made-up languages: one text in a thousand is in the rare one."""
    common, rare = "the cat sat on a mat and ", "zwölf boxkämpfer jagen viktor quer "
    rows = spark.range(3000).select("id", F.when(F.col("id") % 1000 == 7, rare).otherwise(common).alias("text"))
    docs = rows.select(F.col("id").alias("doc_id"), "text", F.when(F.col("text") == rare, "de").otherwise("en").alias("lang"))
    model = fit_languages(docs, most_rows=10)
    assert model.languages == ["de", "en"]
    names = identify_languages(table(spark, [rare, common]), model)
    assert {r.doc_id: r.lang_pred for r in names.collect()} == {5: "de", 8: "en"}


def test_hold_out_rule_and_repeated_rows(spark, small_dir):
    rows = languages_job(spark, small_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows) and {r.held_out for r in rows} == {True, False}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    # Labels of held-out documents play no part in the predictions.
    blind = fit_languages(docs.withColumn("lang", F.when(~held_out, F.col("lang"))))
    twice = identify_languages(docs.union(docs), blind).groupBy("doc_id", "lang_pred").count().collect()
    assert {(r.doc_id, r.lang_pred, r["count"]) for r in twice} == {(r.doc_id, r.lang_pred, 2) for r in rows}


def test_odd_texts(spark, data_root):
    docs, _ = documents(spark, data_root)
    rows = [*texts(), "12 + 34", "é", "½", "① Ⅷ ²"]
    found = by_id(identify_languages(table(spark, rows), fit_languages(docs, 100)))
    for i, text in enumerate(rows):
        row = found[3 * i + 5]
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= row["score"] <= 1.0
    nothing = fit_languages(docs.limit(0))
    assert identify_languages(table(spark, ["a b"]), nothing).first().lang_pred == "und"
    assert identify_languages(table(spark, ["a"]).limit(0), nothing).collect() == []
