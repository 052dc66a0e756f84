"""Languages of held-out documents, and how evidence beside the text counts."""

import pytest
from pyspark.sql import functions as F

from tallyspark.llm.language import identify, known_language_documents, page_languages, train

SENTENCES = {"en": "the cat and the dog went to the house with them", "de": "der hund und die katze gehen nicht in das haus",
             "fr": "le chat et le chien sont dans la maison avec eux"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, " ".join(s.split()[i:] + s.split()[:i])) for k, s in SENTENCES.items() for i in range(9)]
    return train(spark.createDataFrame(rows, "lang string, text string"), "text", "lang")


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held = docs.where("doc_id % 4 = 0")
    found = identify(held, train(docs.where("doc_id % 4 > 0"), "text", "lang"), F.col("text"), host=F.col("source"))
    right, total = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.count("*")).first()
    assert right > 0.95 and total == held.count()


def test_rare_languages_are_learned(spark):
    rows = [("en", f"{SENTENCES['en']} {k}") for k in range(2000)] + [("el", "η γάτα και ο σκύλος πήγαν στο σπίτι")]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    model = train(labelled, "text", "lang", max_rows=20)
    assert list(model) == ["el", "en"]
    assert identify(labelled, model, F.col("text")).where("language = lang").count() == len(rows)


def test_declared_language_and_host_decide_short_texts(spark, model):
    rows = [(s, k, f"{k}.example") for k, s in SENTENCES.items() for _ in range(20)]
    rows += [("xxx", "de", None), ("xxx", None, "fr.example"), (None, "de", "de.example"), ("123 !", "en", None)]
    frame = spark.createDataFrame(rows, "text string, declared string, host string")
    found = identify(frame, model, F.col("text"), declared=F.col("declared"), host=F.col("host"))
    got = {(r.text, r.declared, r.host): (r.language, r.confidence) for r in found.collect()}
    assert found.count() == len(rows)
    assert all(got[s, k, f"{k}.example"][0] == k for k, s in SENTENCES.items())
    assert got["xxx", "de", None][0] == "de" and got["xxx", None, "fr.example"][0] == "fr"
    assert got[None, "de", "de.example"] == got["123 !", "en", None] == (None, 0.0)


def test_queries_keep_their_rows(spark, small_dir, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet")
    assert page_languages(spark, odd_dir).count() == pages.count()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = known_language_documents(spark, docs)
    assert kept.schema == docs.schema and kept.count() > 0.97 * docs.count()
    assert known_language_documents(spark, docs.limit(0)).count() == 0
