"""Tests for the corpus pipeline, using documents that exercise every stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, table
from wattloom.llm.pieces import PieceModel, decode


def with_length(docs):
    return docs.withColumn("n_chars", length("text").cast("long"))


def test_pipeline_applies_every_stage(spark, tmp_path):
    shared_passage = generate_text(99, 60)
    texts = {
        doc_id: generate_text(doc_id, 100, "aa" if doc_id % 2 else "bb")
        for doc_id in range(20)
    }
    dirty_texts = {
        1: f"{texts[1]}<{shared_passage}",
        3: f"{texts[3]}[{shared_passage}",
        20: texts[5],
        21: "12 34",
    }
    rows = [
        (
            doc_id,
            text,
            "bb" if doc_id in range(0, 20, 2) else "aa",
            "rare" if doc_id in (1, 3) else "main",
        )
        for doc_id, text in (texts | dirty_texts).items()
    ]
    with_length(table(spark, rows)).write.parquet(f"{tmp_path}/documents.parquet")

    decoded_rows = decode(
        corpus_pipeline.run(spark, str(tmp_path)), PieceModel.load()
    ).collect()
    expected = texts | {1: f"{texts[1]}<", 3: f"{texts[3]}["}
    assert all(
        row.lossless and row.decoded == expected[row.doc_id] for row in decoded_rows
    )
    repetitions = Counter(row.doc_id for row in decoded_rows)
    assert (repetitions.pop(1), repetitions.pop(3)) == (3, 3)
    assert list(repetitions.values()) == [1] * 14


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    docs = with_length(corpus.make_edge_case_documents(spark))
    result = stage(spark, docs, "")
    assert result.collect()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.dtypes == docs.dtypes
    assert stage(spark, with_length(documents(spark, [])), "").collect() == []


def test_stage_outputs_on_edge_case_rows(spark):
    docs = with_length(corpus.make_edge_case_documents(spark))
    input_counts = Counter((row.doc_id, row.text) for row in docs.collect())
    language_filtered, near_deduped, passage_deduped, mixed, encoded = (
        stage(spark, docs, "") for _, stage in corpus_pipeline.STAGES
    )

    def count_rows(df, text_col: str = "text") -> Counter:
        return Counter(map(tuple, df.select("doc_id", text_col).collect()))

    def exclude_ids(*doc_ids: int) -> Counter:
        return Counter(
            {row: count for row, count in input_counts.items() if row[0] not in doc_ids}
        )

    # Among texts containing letters, the language filter may reject only those a few characters long.
    assert (
        exclude_ids(*range(10))
        <= count_rows(language_filtered)
        <= exclude_ids(0, 1, 2, 3, 5, 9)
    )
    assert count_rows(near_deduped) == Counter(list(exclude_ids(1, 2, 3)))
    assert count_rows(passage_deduped) == exclude_ids(21, 23)
    assert all(
        count <= 3 * input_counts[row] for row, count in count_rows(mixed).items()
    )
    assert count_rows(mixed.where("doc_id IN (22, 23)")).total() == 9
    assert count_rows(decode(encoded, PieceModel.load()), "decoded") == input_counts


def test_resumes_after_interruption_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    def drop_first(spark, docs, sf_dir):
        return docs.where("doc_id > 0")

    def interrupt(spark, docs, sf_dir):
        raise InterruptedError

    def run_pipeline(last_stage) -> list:
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("one", drop_first), ("two", last_stage)]
        )
        report = corpus_pipeline.run_resumable(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
        assert spark.read.parquet(report[-1].path).count() == report[-1].row_count
        return [(row.row_count, row.resumed) for row in report]

    documents(spark, "abc").write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(InterruptedError):
        run_pipeline(interrupt)
    assert run_pipeline(drop_first) == [(2, True), (2, False)]
    assert run_pipeline(interrupt) == [(2, True), (2, True)]
    documents(spark, "de").write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    assert run_pipeline(drop_first) == [(3, False), (3, False)]
