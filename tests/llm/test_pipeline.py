"""The corpus pipeline as a whole, on a few documents made up for the test."""

from __future__ import annotations

import pytest

from .test_operators import words

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_copies_leaks_and_insults_do_not_reach_the_sequences(spark, tmp_path):
    texts = {k: words(2000 + k, 90) for k in range(40)}
    for k in range(1, 40, 4):  # "grobian" stands in for an insult
        texts[k] = "grobian " + texts[k]
    near = texts[2].split()
    near[30] = "changed"
    question = "Which of the seven old bridges over the long river was built first by the monks of the northern abbey"
    texts |= {100: texts[0], 101: " ".join(near), 102: f"{words(7, 40)}. {question}. {words(8, 40)}", 103: "", 104: None}
    rows = [(k, t, "en", "s", len(t or ""), 7) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, n_removed int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, k % 4 == 1) for k in range(40)], "doc_id long, quality int, toxic boolean").selectExpr("doc_id", "quality", "cast(toxic AS int) AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = {r["doc_id"]: r["doc_tokens"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {k for k in range(40) if k % 4 != 1}
    assert clean <= set(packed) <= clean | {101, 103, 104}
    assert packed.get(101, 0) < packed[2] / 2
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert cut.columns == docs.columns and {r["n_removed"] for r in cut.collect()} == {7}
