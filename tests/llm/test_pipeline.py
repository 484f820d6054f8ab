"""The corpus pipeline over the smallest tables."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_their_decisions(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        stage(spark, docs, data).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows = docs.collect()
        assert docs.columns == columns and {r.doc_id for r in rows} <= before
        assert all(r.text == texts[r.doc_id] for r in rows)
        assert len(rows) > 100
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data)
    assert encoded.count() == len(rows) and encoded.where("n_tokens = 0").count() <= 1


def test_near_copies_leave_one_of_each_group(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text), (2, text.upper()), (2, text.upper()), (3, "something else altogether here"), (None, "x"), (None, text),
            (3, "another text under the same number"), (None, "no number but words of its own"),
            (None, "No number but words of its own")]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [
        (0, "no number but words of its own"), (0, "x"), (1, text), (3, "another text under the same number"),
        (3, "something else altogether here")]


def test_stages_with_clashing_columns_odd_rows_and_empty_tables(spark, tmp_path):
    text = "The river ran high. The bridge was old and the evening was long, and nobody came."
    rows = [(i, None if i == 3 else "" if i == 4 else f"{text} {i} " * 3, "en", None if i == 5 else "web", len(text), i) for i in range(40)]
    rows += [rows[0], (None, f"{text} without a number", None, None, None, 7)]
    names = "row int, own string, fp string, score string, size string, ids string, lang_pred string, position string, word string"
    docs = spark.createDataFrame(
        [r + ("x",) * 8 for r in rows], "doc_id long, text string, lang string, source string, n_chars int, " + names)
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        if name != "encoding":
            assert found.columns == docs.columns
            kept = {(r.doc_id, r.text, r.row) for r in found.collect()}
            assert kept <= {(r[0], r[1], r[5]) for r in rows} and len(kept) >= 20
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_the_whole_pipeline(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = corpus_pipeline.run(spark, data)
    assert result.columns == ["doc_id", "n_tokens", "ids"] and result.count() > 100
