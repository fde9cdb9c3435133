"""End-to-end tests for the corpus pipeline on sample and synthetic documents."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from peerprice.llm.queries import read_table
from tests.llm.corpus import make_df, with_extra_columns


def write_corpus_tables(data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture
def inputs_seen(monkeypatch):
    """Record the input columns and document IDs of each pipeline stage."""
    stage_inputs = []

    def spy_on(stage):
        def run(spark, docs, data_dir):
            stage_inputs.append(
                (docs.columns, [row.doc_id for row in docs.select("doc_id").collect()])
            )
            return stage(spark, docs, data_dir)

        return run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return stage_inputs


def test_each_stage_removes_expected_documents(
    spark, small_dir, tmp_path, inputs_seen, tokenizer
):
    sample = read_table(spark, small_dir)
    labels = read_table(spark, small_dir, "labels")
    clean_docs = (
        sample.join(labels.where("toxic = 0 AND quality = 1"), "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    text = next(
        doc.text for doc in clean_docs if doc.lang == "en" and doc.n_chars > 2000
    )
    synthetic_rows = [
        (1001, None),
        (1002, ""),
        (1003, "12345 !!!"),
        (1004, "これは知らない文字です"),
    ]
    synthetic_rows += [
        (1005, f"{text[:600]} stup1d m0r0n, w0rthless idi0t"),
        (1006, text),
        (1006, text),
    ]
    synthetic_rows += [(1007, f"{text} and the end"), (None, text)]
    long_text = " ".join(random.Random(1).choices(text.split(), k=150_000))
    synthetic_rows += [(1008, long_text)]
    docs = sample.unionByName(make_df(spark, synthetic_rows), allowMissingColumns=True)
    docs = with_extra_columns(docs, "lang_score", "toxicity", "component_id", "offset")

    segments = corpus_pipeline.run(
        spark, write_corpus_tables(tmp_path, docs, labels)
    ).collect()

    assert [columns for columns, _ in inputs_seen] == [docs.columns] * 4
    retained_ids = [
        {i for i in ids if i is None or i > 1000} for _, ids in inputs_seen[1:]
    ]
    assert retained_ids == [
        {1005, 1006, 1007, 1008, None},
        {1006, 1007, 1008, None},
        {1008},
    ]
    assert (
        sum(s.length for s in segments if s.doc_id == 1008)
        == len(tokenizer.encode(long_text)) + 1
    )
    assert {doc.doc_id for doc in clean_docs} <= set(inputs_seen[2][1])
    assert sorted(
        segment.doc_id for segment in segments if segment.start == 0
    ) == sorted(inputs_seen[3][1])


def test_rejects_corpus_without_language_labels(spark, small_dir, tmp_path):
    docs = read_table(spark, small_dir).withColumn("lang", lit(None).cast("string"))
    with pytest.raises(ValueError, match="language to learn from"):
        corpus_pipeline.run(
            spark,
            write_corpus_tables(tmp_path, docs, read_table(spark, small_dir, "labels")),
        )


def test_empty_tables_produce_empty_output(spark, small_dir, tmp_path):
    docs, labels = (
        read_table(spark, small_dir, name).limit(0) for name in ("documents", "labels")
    )
    assert (
        corpus_pipeline.run(spark, write_corpus_tables(tmp_path, docs, labels)).count()
        == 0
    )
