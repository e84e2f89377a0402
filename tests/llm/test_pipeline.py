"""The corpus pipeline from end to end, on made-up documents with clashing column names."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_pipeline_keeps_one_copy_of_each_text(spark, scratch_dir):
    words = [f"{a}{b}" for a in ("wer", "lan", "tis", "mok") for b in ("den", "ker", "tal", "run", "sin")]
    text = " ".join(words * 4)
    texts = [text, text, text + " more", None, "", "123 !", "a short one", "x" * 50_000 + " long"]
    names = ["score", "lang_pred", "_text", "_copy", "row", "doc", "copy", "_row_number"]
    rows = [(n, t, "en", *[n] * len(names)) for n, t in enumerate(texts)]
    schema = "doc_id BIGINT, text STRING, lang STRING, " + ", ".join(f"{name} INT" for name in names)
    docs = spark.createDataFrame(rows, schema)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        assert docs.columns == [field.partition(" ")[0] for field in schema.split(", ")]
    assert sorted(r.doc_id for r in docs.collect()) == [1, 6, 7]

    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.collect()} == {1, 6, 7}
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
