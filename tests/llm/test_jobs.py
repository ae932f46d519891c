"""End-to-end job tests that compare results with the SQL definitions and inspect query plans."""

import duckdb
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, TABLES, generate_text, write_corpus
from tests.support import assert_same_rows
from verdictflow import definitions
from verdictflow.llm import jobs


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS[:-1] * 2,
        *(f"{generate_text(n % 7, 40)}\n FOOTER\t" for n in range(12)),
    ]
    html = [
        None,
        "",
        "é" * 499,
        "é" * 499,
        *["é" * 500] * 3,
        *["WARC/1.1\r\n\r\n\0" * 4_000] * 2,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[(i - 3, text) for i, text in enumerate(texts)],
        pages=[(page_id, None, page) for page_id, page in enumerate(html)],
        benchmark=[
            (9, generate_text(1, 14)),
            (10, generate_text(1, 11)),
            (10, "LA-la"),
            (3, None),
            (4, "?"),
        ],
    )


@pytest.mark.parametrize("corpus", ["sample_archive", "odd_corpus"])
@pytest.mark.parametrize(
    "job",
    [
        jobs.frequent_lines,
        jobs.benchmark_contamination,
        jobs.near_duplicates,
        jobs.warc_round_trip,
    ],
)
def test_job_matches_sql_definition(spark, job, corpus, request):
    corpus_dir = request.getfixturevalue(corpus)
    result_df = job(spark, corpus_dir)
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(definitions.load(job.__name__))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    "job", [jobs.licence_scan, jobs.benchmark_contamination, jobs.quality_verdicts]
)
def test_scans_evaluate_udf_once_without_shuffle(spark, job, odd_corpus, capsys):
    job(spark, odd_corpus).filter("n_words > 0").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan and "source" not in plan


def test_pseudonymization_avoids_python_udfs_and_warns_on_default_key(
    spark, odd_corpus, capsys
):
    with pytest.warns(UserWarning, match="anyone can undo"):
        jobs.pseudonymized_texts(spark, odd_corpus).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
