"""The stages in a row, on texts made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _copies int, _rank string, tree string"


def _documents():
    random.seed(9)
    vocabulary = ["".join(random.choices("abcdefghilmnorstu", k=random.randint(2, 8))) for _ in range(3000)]
    text = lambda n: " ".join(random.choices(vocabulary, k=n))
    texts = [text(random.randint(80, 400)) for _ in range(60)]
    passage = text(60)
    texts += [t + " " + passage for t in texts[:5]] + texts[5:9] + [text(60) + " " + passage] + [text(150_000), None, "", "# $ % " * 200]
    rows = [(i, t, "en", random.choice(["a", "a", "b", None]), len(t or ""), 7, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[12], (None, texts[13], None, None, None, None, None, None)]


def test_documents_to_sequences(spark, tmp_path):
    rows = _documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 70), 0) for i in range(70)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = stage(spark, before, str(tmp_path)).cache()
        assert before.columns == docs.columns and before.count() > 0
    words = sum(len((r.text or "").split()) for r in before.collect())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    found = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= 4096 for r in found)
    parts = packed.collect()
    assert all(len(r.ids) == 4 * r.length for r in parts) and sum(r.length for r in parts) > words
    assert max(r.piece for r in parts) > 30


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
