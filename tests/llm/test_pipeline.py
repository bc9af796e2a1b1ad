"""Stages of the corpus pipeline on small texts made up for the tests."""

import corpus_pipeline


def test_one_copy_stays_of_rows_with_equal_or_null_ids(spark):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(60))

    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (None, text("c")), (4, text("d"))]
    rows += [(3, text("d")), (None, text("d")), (1, text("e")), (5, None), (5, None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_chars long").repartition(3)
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    expected = [(1, text("a")), (None, text("b")), (None, text("c")), (3, text("d")), (1, text("e")), (5, None), (5, None)]
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        f"Row(doc_id={i}, text={t!r})" for i, t in expected
    )
    whole = corpus_pipeline.repeated_passages(spark, kept.where("text is not null"), "")
    assert {r.text for r in whole.collect()} == {t for _, t in expected if t}
