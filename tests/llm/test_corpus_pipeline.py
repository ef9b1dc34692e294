"""Stages of the corpus pipeline on documents with null and repeated ids. All texts are made up for these tests."""

import numpy as np

import corpus_pipeline


def _sentence(rng, count):
    return " ".join("".join(rng.choice(list("abcdefghijklmnop"), 5)) for _ in range(count))


def test_documents_with_null_and_repeated_ids_are_judged_on_their_own(spark, tmp_path):
    rng = np.random.default_rng(1)
    a, b, c, d, e, leak = (_sentence(rng, 80) for _ in range(6))
    rows = [(None, a), (None, b), (3, c), (3, d), (None, e), (2, e), (5, e), (None, leak), (3, leak + " more")]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.where("text not like '% more'"), str(tmp_path))
    assert found(kept) == sorted([(None, a), (None, b), (3, c), (3, d), (2, e), (None, leak)], key=str)
    spark.createDataFrame([(1, " ".join(leak.split()[20:50]))], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    assert found(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))) == sorted(rows[:7], key=str)
