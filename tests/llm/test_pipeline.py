"""Test the pipeline end to end on injected documents, and every job on empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, write_tables
from tests.support import get_sample_data_dir
from tillhouse import cli, scratch
from tillhouse.llm.__main__ import JOBS


def sample(name):
    return pq.read_table(f"{get_sample_data_dir('sf0.01')}/{name}.parquet")


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    tables = {
        name: sample(name)[:0]
        for name in ("documents", "labels", "embeddings", "pages")
    }
    strings = pa.array([], pa.string())
    timestamps = pa.array([], pa.timestamp("us"))
    return write_tables(
        tmp_path_factory.mktemp("empty_corpus"),
        captures=pa.table({"url": strings, "fetched_at": timestamps}),
        url_list=pa.table(
            {
                "pattern": strings,
                "action": strings,
                "effective_at": timestamps,
                "expires_at": timestamps,
            }
        ),
        **tables,
    )


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_produce_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_cli_parses_job_arguments():
    parser = cli.build_parser({job.__name__: job for job in JOBS})
    assert (
        parser.parse_args(["near_copies", "--data", "corpus", "--radius", "5"]).radius
        == 5
    )


def test_each_stage_removes_its_injected_case_and_preserves_columns(spark, tmp_path):
    rows, labels = sample("documents").to_pylist(), sample("labels")
    good_ids = {row["doc_id"] for row in labels.to_pylist() if row["quality"]}
    long_texts = [
        row["text"]
        for row in rows
        if row["doc_id"] in good_ids and row["n_chars"] > 4000
    ]
    # Reversing the word order preserves quality and avoids sharing passages with other documents.
    first, second = (
        " ".join(reversed(text.split())) for text in list(dict.fromkeys(long_texts))[:2]
    )
    injected_docs = {
        5000: first,
        5001: "### ".join(first.split()),
        5002: first.replace(" ", "", 1),
        5003: first.replace(" the ", " The ", 1),
        5004: f"{second} {' '.join(first.split()[100:180])}",
        5005: None,
        None: second[:900],
    }
    rows += [
        {"doc_id": n, "text": text, "n_chars": len(text or "")}
        for n, text in injected_docs.items()
    ]
    table = pa.Table.from_pylist(
        [
            row | {name: name for name in CONFLICTING_COLUMNS}
            for row in rows + rows[-7:-6]
        ]
    )
    data_dir = write_tables(tmp_path, documents=table, labels=labels)

    docs_df, remaining_by_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = scratch.stage(stage(spark, docs_df, data_dir))
        assert docs_df.columns == table.column_names
        output_rows = docs_df.collect()
        assert {row[-len(CONFLICTING_COLUMNS) :] for row in output_rows} == {
            tuple(CONFLICTING_COLUMNS)
        }
        remaining_by_stage.append(
            sorted(
                row.doc_id - 5000
                for row in output_rows
                if 5000 <= (row.doc_id or 0) < 5005
            )
        )
    assert remaining_by_stage == [[0, 0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4]]
    rows_by_id = {row.doc_id: row for row in output_rows}
    assert (rows_by_id[5000].text, rows_by_id[5004].text, rows_by_id[None].text) == (
        first,
        f"{second} ",
        second[:900],
    )
    assert (
        all(row.n_chars == len(row.text or "") for row in output_rows)
        and len(output_rows) > 700
    )
    assert {
        row.doc_id for row in packing_stage(spark, docs_df, data_dir).collect()
    } == rows_by_id.keys()
