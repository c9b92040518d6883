"""Test the pipeline end to end, all jobs on empty tables, and that native jobs avoid Python UDFs."""

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from lendmart.llm import jobs
from lendmart.llm.piece_encoding import decode_documents
from tests.llm.corpus import (
    SCHEMAS,
    make_document,
    make_edge_case_documents,
    generate_text,
    write_corpus_table,
    table,
    with_conflicting_columns,
)

NATIVE_JOBS = (jobs.source_mix, jobs.quality_verdicts, jobs.url_verdicts)
OTHER_JOBS = (
    jobs.simhash_groups,
    jobs.license_report,
    jobs.piece_encodings,
    jobs.page_texts,
    jobs.embedding_neighbours,
    jobs.secret_report,
    jobs.repeated_passages,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_corpus_table(spark, input_dir, name, [])
    return str(input_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The password is fake test data.
    text_with_secret = f'{generate_text("leak", 150)} password = "correct-horse" {generate_text("more", 50)}'
    clean_rows = [
        make_document(n, generate_text(n, 100), source="big" if n % 10 else "A")
        for n in range(100)
    ]
    rows = [
        *clean_rows,
        make_document(100, text_with_secret, source="A"),
        make_document(101, generate_text(0, 100).replace(" ", "  "), source="A"),
        make_document(102, generate_text("junk", 100).replace(" ", "### "), source="A"),
        make_document(103, "too short", source="A"),
        *make_edge_case_documents(),
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus_table(spark, tmp_path, "documents", rows)
    )
    decoded_rows = decode_documents(encoded_df).collect()

    assert all(row.round_trip for row in decoded_rows)
    upsampled_rows = sorted(
        (row.doc_id, row.text) for row in decoded_rows if row.source == "A"
    )
    expected = [row[:2] for row in clean_rows[::10]] + [
        (100, text_with_secret.replace("correct-horse", "[SECRET]"))
    ]
    assert upsampled_rows == sorted(expected * 3)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, stage):
    documents_df = with_conflicting_columns(
        table(spark, "documents", make_edge_case_documents())
    )
    result_df = stage(spark, documents_df, "unused")
    assert (
        result_df.columns == documents_df.columns
        or stage is corpus_pipeline.STAGES[-1][1]
    )
    assert (
        set()
        < {row.doc_id for row in result_df.collect()}
        <= {row[0] for row in make_edge_case_documents()}
    )


@pytest.mark.parametrize("job", NATIVE_JOBS + OTHER_JOBS)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize("job", NATIVE_JOBS)
def test_native_job_plans_have_no_python_operators(
    harsh, samples, monkeypatch, target, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    job(harsh, str(samples / "sf0.001")).write.parquet(target)
    for operator in (
        "Python",
        "Arrow",
        "Pandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert not any(operator in plan for plan in plans)
