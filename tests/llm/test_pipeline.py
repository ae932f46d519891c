"""Tests that each pipeline stage removes only the intended data and passes the rest through."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, write_corpus
from tests.support import read_parquet_rows

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 80 + doc_id) for doc_id in range(30)} | {
    30: EDGE_CASE_TEXTS[-1]
}
DIRTY_TEXTS = {
    100: None,
    101: generate_text("shouting", 200).upper(),
    102: CLEAN_TEXTS[3] + " and more",
    103: f"{generate_text('leak', 80)} {generate_text('question', 12)}",
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    texts = {
        doc_id: text and f"{text}\nSubscribe"
        for doc_id, text in (CLEAN_TEXTS | DIRTY_TEXTS).items()
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "en", "ab"[doc_id == 30]) for doc_id, text in texts.items()
        ],
        benchmark=[(1, generate_text("question", 20))],
    )


def test_applies_each_stage_and_skips_completed_stages_on_rerun(spark, corpus, out):
    mixed_rows = run(spark, corpus, out).collect()
    stage_outputs = {name: read_parquet_rows(f"{out}/{name}") for name, _ in STAGES}
    assert [
        sorted({row["doc_id"] for row in rows} - set(CLEAN_TEXTS))
        for rows in stage_outputs.values()
    ] == [
        [102, 103],
        [102, 103],
        [103],
        [],
        [],
    ]
    assert {
        row["doc_id"]: row["text"] for row in stage_outputs["decontamination"]
    } == CLEAN_TEXTS
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_outputs["decontamination"]
    )
    assert sorted(
        (row.doc_id, row.copy) for row in mixed_rows if row.source == "a"
    ) == [(doc_id, copy) for doc_id in range(30) for copy in range(3)]
    files = sorted(Path(out).rglob("*"))
    assert (
        run(spark, corpus, out).count() == len(mixed_rows)
        and sorted(Path(out).rglob("*")) == files
    )


def test_rejects_output_dir_from_different_corpus(
    spark, corpus, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    count = run(spark, corpus, out).count()
    with pytest.raises(FileExistsError, match="holds the stages of"):
        run(spark, write_corpus(tmp_path / "other"), out)
    assert run(spark, f"{corpus}/", out).count() == count


@pytest.mark.parametrize("count", [0, 2])
def test_stages_handle_empty_tables_nulls_duplicates_and_column_collisions(
    spark, corpus, count, out
):
    rows = [
        {"doc_id": None, "text": generate_text(1, 60), "lang": None},
        None,
        "",
    ] * count
    extra_columns = "quality lines duplicates overlap mix copy kept _result".split()
    docs = documents(spark, rows).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )
    columns = docs.columns
    for name, stage in STAGES:
        assert docs.columns == columns
        stage(spark, docs, corpus).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    assert docs.columns == [*columns, "copy_"]
    assert docs.select("text", *extra_columns).collect() == [
        (generate_text(1, 60), *extra_columns)
    ] * bool(count)
