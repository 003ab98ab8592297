"""End-to-end tests for the LLM jobs and the corpus pipeline."""

from pathlib import Path

import duckdb
import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.comparing import assert_same_rows, rows_of, values
from tests.llm.corpora import (
    SCHEMA,
    documents,
    apply_random_edits,
    unpack_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tillflow.definitions import load_sql_definition, has_definition
from tillflow.llm import jobs, token_shards, warc, workers
from tillflow.llm.__main__ import JOBS, main
from tillflow.storage.scratch import materialize


@pytest.mark.parametrize("name", list(filter(has_definition, JOBS)))
def test_job_matches_sql_definition(spark, sample_root, name):
    data_dir = sample_root / "sf0.01"
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(load_sql_definition(name)).to_arrow_table().to_pylist()
    assert_same_rows(
        rows_of(JOBS[name](spark, str(data_dir)).select(*expected[0])), expected
    )


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    pages_df.write.parquet(f"{data_dir}/pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert rows_of(job(spark, empty_folder)) == []


@pytest.mark.parametrize(
    ("job", "module"),
    [(jobs.warc_round_trip, warc), (jobs.token_shard_round_trip, token_shards)],
)
def test_file_writes_are_idempotent_on_task_retry(
    spark, sample_root, tmp_path, monkeypatch, job, module
):
    def flaky_map_batches(df, batch_fn, schema):
        def fail_after_first_write(batches):
            yield from batch_fn(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

        return workers.map_batches(df, fail_after_first_write, schema)

    def run_job(run_name: str):
        rows = rows_of(
            job(spark, str(sample_root / "sf0.001"), str(tmp_path / run_name))
        )
        return rows, sorted(path.name for path in Path(tmp_path, run_name).glob("*/*"))

    baseline_rows, baseline_files = run_job("calm")
    monkeypatch.setattr(module, "map_batches", flaky_map_batches)
    rows, files = run_job("disturbed")
    assert_same_rows(rows, baseline_rows)
    assert files == baseline_files


def test_cli_runs_job_and_retains_work_files(spark, sample_root, tmp_path):
    data_dir = str(sample_root / "sf0.001")
    output_dir = str(tmp_path / "listed")
    main(
        [
            "warc_round_trip",
            "--data",
            data_dir,
            "--work",
            str(tmp_path),
            "--output",
            output_dir,
        ]
    )
    assert (
        spark.read.parquet(output_dir).count()
        == spark.read.parquet(f"{data_dir}/pages.parquet").count()
    )
    assert list(tmp_path.glob("warc/*.warc.zst"))


def test_each_stage_processes_previous_stage_output(spark, plain_ids):
    notice = "All rights are reserved by the publisher."
    article = generate_text(50, 300)
    rows = [
        *((n, f"{generate_text(n, 80)}\n{notice}", f"site {n}") for n in range(1, 6)),
        *((n, generate_text(40, 60), f"site {n}") for n in range(10, 15)),
        (0, notice, "site 0"),
        (20, article, None),
        (21, apply_random_edits(article, 2, 0), None),
        # Synthetic email address.
        *[(30, f"{generate_text(30, 60)} jo@example.org", None)] * 2,
        (31, None, None),
        (None, generate_text(32, 5000), None),
    ]
    docs = documents(spark, rows)
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, ""))
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        doc_ids_by_stage.append(values(rows_of(docs), "doc_id"))
    assert doc_ids_by_stage[0] == [
        None,
        1,
        2,
        3,
        4,
        5,
        10,
        11,
        12,
        13,
        14,
        20,
        21,
        30,
        30,
    ]
    assert doc_ids_by_stage[1] == [None, 1, 2, 3, 4, 5, 10, 20, 21, 30, 30]
    assert (
        doc_ids_by_stage[2] == doc_ids_by_stage[3] == [None, 1, 2, 3, 4, 5, 10, 20, 30]
    )

    texts = dict(values(rows_of(docs), "doc_id", "text"))
    assert (texts[2], texts[30]) == (
        generate_text(2, 80),
        f"{generate_text(30, 60)} [EMAIL]",
    )
    assert docs.filter("n_chars != length(text)").isEmpty()
    chunks = rows_of(corpus_pipeline.STAGES[-1][1](spark, docs, "").orderBy("start"))
    for doc_id, text in texts.items():
        token_ids = [
            n
            for chunk in chunks
            if chunk["doc_id"] == doc_id
            for n in unpack_token_ids(chunk["ids"])
        ]
        assert token_ids == [*plain_ids(jobs.WORD_TOKENIZER, text), jobs.EOS_TOKEN_ID]


def test_pipeline_retains_clean_documents_from_edge_case_input(spark, tmp_path):
    rows = make_edge_case_rows()
    documents(spark, rows).select(*SCHEMA.names).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    clean_doc_ids = {doc_id for doc_id, text in rows if len((text or "").split()) >= 50}
    first_chunks = rows_of(
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0")
    )
    assert values(first_chunks, "doc_id") == sorted(clean_doc_ids)
