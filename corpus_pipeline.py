"""Build training batches from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns, including passthrough columns of any name. Every
stage processes texts without truncation, treats a null text as empty and a null id like any other
id, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from textlens.execution import new_scratch_dir, repartition_small_scan
from textlens.llm.decontamination import mark_contamination
from textlens.llm.line_dedup import drop_common_lines
from textlens.llm.near_duplicates import drop_near_duplicates
from textlens.llm.packing import plan_batches
from textlens.llm.quality import apply_quality_rules
from textlens.llm.queries import read_corpus_table
from textlens.llm.tokens import Tokenizer
from textlens.session import build_session
from textlens.sources.job_output import JobRun, fingerprint_files


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and mostly boilerplate documents, and strip boilerplate from the rest.

    Null and empty texts count as too short. Duplicate rows count once and are kept or dropped
    together.
    """
    evaluated_df = apply_quality_rules(_alias_passthrough_columns(docs))
    return _restore_input_columns(
        _apply_cleaned_text(evaluated_df.filter("kept")), docs
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents; duplicate rows count once.

    Every row is kept, even if its text becomes empty.
    """
    return _restore_input_columns(
        _apply_cleaned_text(drop_common_lines(_alias_passthrough_columns(docs))), docs
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Documents match when their five-word shingles have a Jaccard similarity of at least 80%.
    Duplicate rows are reduced to one. Documents without words never match another document.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words covered by 13-grams from the benchmark table.

    Texts without words are kept, and duplicate rows are kept or dropped together.
    """
    flagged_df = mark_contamination(
        _alias_passthrough_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(flagged_df.filter("NOT contaminated"), docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to length buckets and batches, returning one row per sequence.

    A long text is split into several sequences; an empty text yields only an end-of-text token.
    """
    return plan_batches(docs, Tokenizer(spark))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the batch plan.

    Each stage's result is written as Parquet under the stage name and read back by the next stage.
    If the previous run in ``output`` was interrupted and had the same input files, its completed
    stages are skipped. ``output`` defaults to a new scratch directory under the shared directory.
    """
    documents_path = f"{sf_dir}/documents.parquet"
    benchmark_path = f"{sf_dir}/benchmark.parquet"
    input_fingerprint = "\n".join(
        fingerprint_files(spark, path) for path in (documents_path, benchmark_path)
    )
    job = JobRun(spark, output or new_scratch_dir(spark, "corpus"), input_fingerprint)
    docs = spark.read.parquet(documents_path)
    for name, stage in STAGES:
        docs = job.table(
            name, partial(stage, spark, repartition_small_scan(docs), sf_dir)
        )
    job.complete()
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that operator output columns cannot overwrite them."""
    stage_columns = ("doc_id", "text", "source", "n_chars")
    names = [
        name if name in stage_columns else f"extra_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return docs.toDF(*names)


def _restore_input_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*_alias_passthrough_columns(docs).columns).toDF(*docs.columns)


def _apply_cleaned_text(result: DataFrame) -> DataFrame:
    """Replace ``text`` with ``kept_text`` where they differ, and update ``n_chars`` to match."""
    changed = col("kept_text") != col("text")
    updates = {"text": col("kept_text"), "n_chars": length("kept_text")}
    return result.withColumns(
        {
            name: when(changed, update).otherwise(col(name))
            for name, update in updates.items()
            if name in result.columns
        }
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the result of each stage; a stopped run goes on"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
