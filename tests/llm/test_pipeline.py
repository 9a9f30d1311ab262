"""Test the five pipeline stages on a synthetic corpus with one targeted case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strongroom.llm.queries import build_packing_plan
from strongroom.operators.lineage import materialize
from strongroom.sources.inputs import input_path, read_input
from tests.comparing import assert_same_rows
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.samples import make_df

BENCHMARK_ITEM = generate_text("item", 30)
TOXIC_DOC_IDS = set(range(0, 200, 5))
COPY, LEAK, SECRET = 200, 201, 202


def with_document_columns(df):
    n_chars = F.length("text").cast("long")
    return df.withColumns(
        {"lang": F.lit("xx"), "source": F.lit("made up"), "n_chars": n_chars}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [
        f"{generate_text(n, 60)}{' blockhead' * (n in TOXIC_DOC_IDS)}"
        for n in range(200)
    ]
    texts += [
        texts[1].upper(),
        f"{generate_text(-1.5, 60)} {BENCHMARK_ITEM}",
        "Use password=made-up-password now",
    ]
    tables = {
        "documents": with_document_columns(documents(spark, texts)),
        "labels": make_df(
            spark,
            [(n, n in TOXIC_DOC_IDS) for n in range(160)],
            "doc_id long, toxic boolean",
        ),
        "benchmark": make_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    for name, df in tables.items():
        df.coalesce(2).write.parquet(input_path(data_dir, name))
    return data_dir


def test_each_stage_affects_only_its_target_documents(spark, folder):
    docs_df = input_df = read_input(spark, folder, "documents")
    for (_, stage), affected_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_DOC_IDS, {COPY}, {LEAK}, {SECRET}]
    ):
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert {
            row.doc_id for row in set(previous_df.collect()) - set(docs_df.collect())
        } == affected_ids
    redacted_df = docs_df.filter(F.col("doc_id") == SECRET).select("text", "n_chars")
    assert_same_rows(redacted_df, [("Use [REDACTED] now", 18)])
    packed_df = corpus_pipeline.run(spark, folder)
    assert_same_rows(
        *(
            df.drop("sequence_id", "offset")
            for df in (packed_df, build_packing_plan(docs_df))
        )
    )


def test_all_stages_handle_edge_case_rows(spark, folder, odd_documents):
    docs_df = with_document_columns(odd_documents)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
    assert {row.doc_id for row in docs_df.collect()} == dict(
        make_edge_case_rows()
    ).keys() - {1, 2}


def test_all_stages_handle_empty_input(spark, folder, no_documents):
    docs_df = with_document_columns(no_documents)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
    assert docs_df.collect() == []
