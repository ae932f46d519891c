"""CLI entry point: ``python -m verdictflow``, or the same file under ``spark-submit``."""

import argparse
import inspect
import json
import logging
import signal
import threading
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from verdictflow import catalog
from verdictflow.operators import counters
from verdictflow.plans.cache import append_expiries
from verdictflow.plans.daily import run_day
from verdictflow.plans.enrichment import run_backlog
from verdictflow.plans.recovery import run_redelivery, run_retries
from verdictflow.runtime.writers import ForeignStateError
from verdictflow.session import build_session
from verdictflow.settings import Clock, SettingsError, load_settings
from verdictflow.streaming.enrichment import EnrichmentService, wall_clock_ms


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "verdictflow", description="Enrich activities with verdicts."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_settings_command(name: str, action) -> argparse.ArgumentParser:
        subparser = _add_command(subparsers, name, action)
        subparser.add_argument("settings", help="a TOML file like conf/enrichment.toml")
        return subparser

    serve_parser = add_settings_command("serve", _serve)
    serve_parser.add_argument(
        "--every", default="5 seconds", help="time between batches"
    )
    serve_parser.add_argument(
        "--until-caught-up", action="store_true", help="stop at the topics' end"
    )
    serve_parser.add_argument(
        "--restarts", type=int, default=3, help="failures in a row to survive"
    )
    add_settings_command("status", _show_status)
    add_settings_command("sweep", _sweep)
    add_settings_command("enrich", _enrich)
    add_settings_command("day", _enrich_day).add_argument(
        "day", type=date.fromisoformat, help="like 2024-03-18"
    )
    add_settings_command("retry", _retry)
    add_settings_command("redeliver", _redeliver)
    _add_job_commands(subparsers, catalog.jobs())
    return parser


def build_job_parser(
    program: str, description: str, jobs: Mapping[str, Callable[..., DataFrame]]
) -> argparse.ArgumentParser:
    """Build a parser for :func:`execute` that only lists and runs the given jobs."""
    parser = argparse.ArgumentParser(program, description=description)
    _add_job_commands(parser.add_subparsers(required=True), jobs)
    return parser


def _add_command(subparsers, name: str, action, **defaults) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(
        name, help=action.__doc__, description=action.__doc__
    )
    subparser.set_defaults(action=action, **defaults)
    return subparser


def _add_job_commands(subparsers, jobs: Mapping[str, Callable[..., DataFrame]]) -> None:
    run_parser = _add_command(subparsers, "run", _run_job, jobs=jobs)
    run_parser.add_argument("job", choices=sorted(jobs), metavar="job")
    run_parser.add_argument("archive", help="the folder that holds the tables")
    run_parser.add_argument(
        "parameters", nargs="*", type=_parse_parameter, metavar="name=value"
    )
    run_parser.add_argument(
        "--result", help="a new folder for the whole result, as Parquet"
    )
    _add_command(subparsers, "jobs", _list_jobs, jobs=jobs)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _show_counters(ledger_df: DataFrame) -> None:
    ledger_df.agg(*counters.counter_aggs(*counters.COUNTERS)).show()


def _serve(arguments: argparse.Namespace) -> None:
    """Enrich the source topic as it grows, until interrupted."""
    spark = build_session()
    settings = load_settings(spark, arguments.settings)
    service = EnrichmentService(
        spark, settings, follow_lookup=settings.clock == Clock.WALL
    )
    available_now = arguments.until_caught_up
    trigger = (
        {"availableNow": True} if available_now else {"processingTime": arguments.every}
    )
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        service.job().run(stop_event, arguments.restarts, **trigger)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    service.totals().show()


def _show_status(arguments: argparse.Namespace) -> None:
    """Show the counters of a stream, running or stopped, as of its last batch."""
    spark = build_session()
    EnrichmentService(spark, load_settings(spark, arguments.settings)).totals().show()


def _sweep(arguments: argparse.Namespace) -> None:
    """Append a delete to the lookup topic for every verdict that has expired by now."""
    spark = build_session()
    settings = load_settings(spark, arguments.settings)
    if settings.expiry is None:
        raise SettingsError("a sweep needs the cache settings")
    append_expiries(
        spark, settings.topics.lookup, wall_clock_ms(), settings.expiry.ttl_ms
    )


def _enrich(arguments: argparse.Namespace) -> None:
    """Enrich all that the source topic holds, as one batch."""
    spark = build_session()
    _show_counters(run_backlog(spark, load_settings(spark, arguments.settings)))


def _enrich_day(arguments: argparse.Namespace) -> None:
    """Enrich the messages that arrived on one UTC day."""
    spark = build_session()
    run_day(spark, load_settings(spark, arguments.settings), arguments.day).show()


def _retry(arguments: argparse.Namespace) -> None:
    """Enrich a retry topic, named as the source, once per activity."""
    spark = build_session()
    _show_counters(run_retries(spark, load_settings(spark, arguments.settings)))


def _redeliver(arguments: argparse.Namespace) -> None:
    """Enrich every message of a retry topic, named as the source, repeats included."""
    spark = build_session()
    _show_counters(run_redelivery(spark, load_settings(spark, arguments.settings)))


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one of the jobs on an archive."""
    job = arguments.jobs[arguments.job]
    parameters = dict(arguments.parameters)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if not set(parameters) <= set(accepted_params):
        raise SettingsError(
            f"{arguments.job} takes: {', '.join(accepted_params) or 'no parameters'}"
        )
    result_df = job(build_session(arguments.job), arguments.archive, **parameters)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show()


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in arguments.jobs.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the enrichment CLI."""
    execute(_build_parser(), argv)


def execute(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    """Parse and run a command. Invalid settings print an error and exit with status 2."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("verdictflow").setLevel(logging.INFO)
    arguments = parser.parse_args(argv)
    try:
        arguments.action(arguments)
    except (SettingsError, ForeignStateError) as error:
        parser.error(str(error))
