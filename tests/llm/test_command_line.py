"""Tests for listing jobs and running them with parameters from the CLI."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import write_corpus
from tests.support import make_arrow_table, read_parquet_rows
from verdictflow import cli
from verdictflow.llm.__main__ import main
from verdictflow.llm.token_counts import Tokenizer


def test_every_operator_has_a_job(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "benchmark_contamination",
        "frequent_lines",
        "licence_scan",
        "near_duplicates",
        "pseudonymized_texts",
        "quality_verdicts",
        "source_mix",
        "token_counts",
        "toxicity_scores",
        "warc_round_trip",
    ]


@pytest.mark.parametrize(
    ("edited", "text"), [(False, "one two"), (True, "one and another two")]
)
def test_job_accepts_parameters_and_writes_result(
    spark, tmp_path, out, monkeypatch, edited, text
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    corpus = write_corpus(tmp_path / "corpus", documents=[(1, "one two"), (2, None)])
    schema = "doc_id bigint, start int, deleted int, inserted string"
    pq.write_table(
        make_arrow_table([(1, 3, 0, " and another")], schema),
        tmp_path / "edits.parquet",
    )
    parameters = [f"edits={tmp_path}/edits.parquet"] if edited else []
    main(["run", "token_counts", corpus, *parameters, "--result", out])
    actual = {
        row["doc_id"]: (row["text"], row["tokens"]["n_tokens"])
        for row in read_parquet_rows(out)
    }
    assert actual == {1: (text, Tokenizer.load().count(text)), 2: (None, 0)}


def test_rejects_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["run", "toxicity_scores", "corpus", "threshold=0.5"])
    assert "toxicity_scores takes: cutoff" in capsys.readouterr().err
