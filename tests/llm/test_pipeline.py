"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from textlens.execution import create_local_dataframe
from textlens.sources.job_output import read_output

QUESTION = random_text("question", 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    items = create_local_dataframe(spark, [(1, QUESTION)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, data_dir):
    unique_texts = {doc_id: random_text(doc_id, 200) for doc_id in range(30)}
    banner = random_text("banner", 60)
    advert = random_text("advert", 8)
    rows = [(n, f"{banner}\n{unique_texts[n]}", "portal") for n in range(12)]
    rows += [(n, f"{unique_texts[n]}\n{advert}", f"site {n}") for n in range(12, 24)]
    rows += [(n, unique_texts[n], "blog") for n in range(24, 30)]
    texts_to_drop = {
        100: "too short",
        101: f"{banner}\nnext to nothing",
        102: unique_texts[0],
        103: replace_random_words(unique_texts[25], 2, 1),
        104: f"{random_text('leak', 100)} {QUESTION}",
    }
    rows += [(n, text, "portal") for n, text in texts_to_drop.items()]
    docs = corpus(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")

    packing_plan = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    filter_stages = corpus_pipeline.STAGES[:-1]
    outputs = {
        name: read_output(spark, f"{data_dir}/out", name) for name, _ in filter_stages
    }
    remaining_ids = [[102, 103, 104], [102, 103, 104], [104], []]
    for stage_df, ids in zip(outputs.values(), remaining_ids, strict=True):
        assert stage_df.dtypes == docs.dtypes
        assert_rows_equal(stage_df.select("doc_id"), zip([*unique_texts, *ids]))
    assert outputs["quality_rules"].filter(col("text").contains(banner)).isEmpty()
    cleaned = outputs["decontamination"].select("doc_id", "text", "n_chars")
    assert_rows_equal(
        cleaned, [(n, text, len(text)) for n, text in unique_texts.items()]
    )
    assert_rows_equal(packing_plan.select("doc_id"), zip(unique_texts))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", []),
        ("line_dedup", EDGE_CASE_ROWS),
        ("near_dedup", set(EDGE_CASE_ROWS)),
        ("decontamination", EDGE_CASE_ROWS),
    ],
)
def test_stage_handles_edge_cases_and_conflicting_columns(
    spark, data_dir, name, expected
):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_row = (None, random_text("long", 30_000), None)
    docs = with_conflicting_columns(
        corpus(spark, [*EDGE_CASE_ROWS, long_row]),
        "kept",
        "kept_text",
        "contaminated",
        "n_words",
        "extra_0",
    )
    result = stage(spark, docs, data_dir)
    extra_values = ("mine",) * (len(docs.columns) - 3)
    assert result.dtypes == docs.dtypes
    assert_rows_equal(result, [(*row, *extra_values) for row in [*expected, long_row]])


def test_packing_handles_edge_case_rows(spark, data_dir):
    packing_plan = corpus_pipeline.packing(
        spark, with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS)), data_dir
    )
    assert_rows_equal(
        packing_plan.select("doc_id"), [row[:1] for row in EDGE_CASE_ROWS]
    )


def test_empty_corpus_passes_through_all_stages(spark, data_dir):
    corpus(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, data_dir)) == []


@pytest.mark.parametrize(
    ("late_rows", "redone"), [([], ["last"]), ([(2, "late", "a")], ["first", "last"])]
)
def test_interrupted_run_resumes_only_if_input_is_unchanged(
    spark, data_dir, monkeypatch, late_rows, redone
):
    calls = []
    rows = [(1, "early", "a")]
    documents_path = f"{data_dir}/documents.parquet"

    def fake_stage(name, spark, docs, sf_dir):
        calls.append(name)
        if len(calls) == 2:
            raise InterruptedError
        return docs

    stages = [(name, partial(fake_stage, name)) for name in ("first", "last")]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus(spark, rows).write.parquet(documents_path)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    if late_rows:
        corpus(spark, late_rows).write.parquet(documents_path, mode="append")
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out"), rows + late_rows
    )
    assert calls[2:] == redone
