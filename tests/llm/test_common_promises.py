"""Contract tests: every operator preserves extra columns and handles empty or edge-case input."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, make_dataframe
from verdictflow.llm.decontamination import find_benchmark_overlap
from verdictflow.llm.jaccard import cluster_near_duplicates
from verdictflow.llm.licences import scan_licences
from verdictflow.llm.line_dedup import dedupe_lines
from verdictflow.llm.mixing import assign_round_robin_weights, mix_sources
from verdictflow.llm.pii import pseudonymize
from verdictflow.llm.quality import judge_quality
from verdictflow.llm.token_counts import Tokenizer, apply_edits, count_tokens
from verdictflow.llm.toxicity import fit_toxicity, score_toxicity

CONFLICTING_COLUMNS = """
    _result _RESULT_ _key _salt key value size count doc node lines line position column_0 spread
    profile toxic rank digest summary start length patch a.b
""".split()


def _count_tokens_with_edits(docs):
    tokenizer = Tokenizer.load()
    edits = make_dataframe(
        docs.sparkSession, [], "doc_id bigint, start int, deleted int, inserted string"
    )
    return apply_edits(
        count_tokens(docs, tokenizer, into="out"), edits, tokenizer, "out"
    )


def _fit_and_score_toxicity(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    return score_toxicity(docs, fit_toxicity(docs, labels), into="out")


OPERATORS = {
    "toxicity": _fit_and_score_toxicity,
    "mixing": lambda docs: mix_sources(
        docs, assign_round_robin_weights(docs), into="out"
    ),
    "licences": lambda docs: scan_licences(docs, into="out"),
    "jaccard": lambda docs: cluster_near_duplicates(docs, into="out"),
    "tokens": _count_tokens_with_edits,
    "quality": lambda docs: judge_quality(docs, into="out"),
    "pii": lambda docs: pseudonymize(docs, "made up for the test", into="out"),
    "decontamination": lambda docs: find_benchmark_overlap(
        docs, docs.withColumn("item_id", F.col("doc_id")), into="out"
    ),
    "lines": lambda docs: dedupe_lines(docs, min_docs=2, into="out"),
}
TABLES = {
    "empty": [],
    "odd": [
        *[{"doc_id": 1, "text": generate_text(1, 60), "source": "web"}] * 2,
        {"doc_id": 1, "text": generate_text(2, 60)},
        {"doc_id": None, "text": generate_text(1, 60)},
        dict.fromkeys(["doc_id", "text", "lang"]),
        None,
        "",
    ],
}


@pytest.fixture(scope="module")
def outcomes(spark):
    """Map each test case to a future of its input and output rows.

    Cases run concurrently because tiny Spark jobs spend most of their time waiting.
    """

    def run_case(operator, table):
        docs = documents(spark.newSession(), TABLES[table])
        docs = docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
        result_df = OPERATORS[operator](docs.withColumn("out", F.lit("replaced")))
        assert result_df.columns == [*docs.columns, "out"]
        return docs.collect(), result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        yield {
            case: pool.submit(run_case, *case) for case in product(OPERATORS, TABLES)
        }


@pytest.mark.parametrize("table", TABLES)
@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_input_rows_and_populates_result_column(outcomes, operator, table):
    input_rows, output_rows = outcomes[operator, table].result()
    assert_same_rows([row[:-1] for row in output_rows], input_rows)
    assert all(row.out not in (None, "replaced") for row in output_rows)
