"""Tests that each stage removes its injected cases and leaves clean documents unchanged. The insult is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tapedeck.llm.execution import materialize
from tapedeck.session import create_small_df
from tests.builders import collect_sorted
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    frame,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

SHARED_PASSAGE = generate_text(1, 60)
CLEAN_DOCS = {n: generate_text(n, 200) for n in range(100, 160)} | {
    160: f"start {SHARED_PASSAGE} end"
}
TOXIC_DOCS = {
    n: f"{generate_text(n, 90)}. You zorblat. {generate_text(n + 500, 90)}"
    for n in range(200, 230)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[100],
    301: apply_random_edits(CLEAN_DOCS[101], 1, 2),
    302: CLEAN_DOCS[102].replace("w", "W"),
}
OVERLAPPING_DOCS = {400: f"{generate_text(2, 99)};{SHARED_PASSAGE};more"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    docs_df = frame(
        spark,
        list((CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS).items()),
    )
    docs_df.selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{root}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if doc_id % 4
    ]
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{root}/labels.parquet"
    )
    return str(root)


def run_pipeline_stages(spark, df, folder):
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, folder)).rows
        yield df


def test_stages_remove_toxic_and_duplicate_content(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    non_toxic_df, deduped_df, trimmed_df, packed_df = run_pipeline_stages(
        spark, docs_df, folder
    )
    assert (
        non_toxic_df.dtypes == deduped_df.dtypes == trimmed_df.dtypes == docs_df.dtypes
    )
    assert (
        dict(collect_sorted(non_toxic_df, "doc_id", "text"))
        == CLEAN_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS
    )
    assert (
        dict(collect_sorted(deduped_df, "doc_id", "text"))
        == CLEAN_DOCS | OVERLAPPING_DOCS
    )
    assert dict(collect_sorted(trimmed_df, "doc_id", "text")) == CLEAN_DOCS | {
        400: f"{generate_text(2, 99)};;more"
    }
    assert trimmed_df.filter("n_chars != length(text)").count() == 0

    totals = collect_sorted(
        packed_df.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("packed"))
    )
    assert [
        doc_id
        for doc_id, doc_tokens, packed_tokens in totals
        if doc_tokens == packed_tokens
    ] == [*CLEAN_DOCS, 400]
    assert collect_sorted(corpus_pipeline.run(spark, folder)) == collect_sorted(
        packed_df
    )


def test_handles_edge_cases_and_preserves_extra_columns(spark, folder):
    docs_df = add_conflicting_columns(
        frame(spark, make_edge_case_documents()),
        "score",
        "n_bytes",
        "removed_spans",
        "component_id",
        "length",
    )
    non_toxic_df, deduped_df, trimmed_df, packed_df = run_pipeline_stages(
        spark, docs_df, folder
    )
    assert_conflicting_columns_preserved(trimmed_df)
    assert trimmed_df.dtypes == docs_df.dtypes
    assert (non_toxic_df.count(), deduped_df.count(), trimmed_df.count()) == (
        20,
        15,
        15,
    )
    assert packed_df.filter("start = 0").count() == 15


def test_empty_input(spark, folder):
    assert [
        df.count() for df in run_pipeline_stages(spark, frame(spark, []), folder)
    ] == [0] * 4
