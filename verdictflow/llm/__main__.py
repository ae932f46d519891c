"""CLI entry point for corpus jobs: ``python -m verdictflow.llm``, or under ``spark-submit``."""

from collections.abc import Sequence

from verdictflow import catalog, cli
from verdictflow.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """List the corpus jobs, or run one on a corpus directory."""
    parser = cli.build_job_parser(
        "verdictflow.llm", "Prepare a text corpus.", catalog.discover_jobs(jobs)
    )
    cli.execute(parser, argv)


if __name__ == "__main__":
    main()
