"""Tests for settings files and the CLI. The token is fake."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    activity,
    activity_message,
    make_dataframe,
    make_reply,
    read_parquet_rows,
    topic,
    values,
    verdict_message,
)
from verdictflow import catalog, cli, schemas
from verdictflow.operators.expiry import Expiry
from verdictflow.settings import Clock, Settings, SettingsError, load_settings
from verdictflow.sources.archive import Archive
from verdictflow.sources.topics import Topic

ROOT = Path(__file__).parent.parent
SAMPLE_CONFIG_PATH = ROOT / "conf" / "enrichment.toml"


@pytest.fixture(autouse=True)
def environment(spark, monkeypatch):
    monkeypatch.setenv("REPUTATION_TOKEN", "made-up-token")
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_sample_settings_load_and_omit_token_from_repr(spark):
    settings = load_settings(spark, str(SAMPLE_CONFIG_PATH))
    assert settings.topics.feeds_back and settings.topics.rejects.format == "parquet"
    source_options = settings.topics.source.options
    assert source_options.keys() == {"kafka.bootstrap.servers", "maxOffsetsPerTrigger"}
    assert (settings.expiry, settings.service.requests_per_second) == (Expiry(), 10)
    assert {"Authorization": "Bearer made-up-token"} in settings.service.connect.args
    assert "made-up-token" not in repr(settings)


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("state_dir =", "# state_dir =", "state_dir is missing"),
        (
            "dest =",
            "destination =",
            "topics.dest is missing; topics.destination is not a setting",
        ),
        (
            '"kafka.bootstrap.servers"',
            "brokers",
            "needs the option kafka.bootstrap.servers",
        ),
        ('format = "kafka"', 'format = "csv"', "topic format 'csv'"),
        ("https://", "ftp://", "must be an http or https address"),
        ("REPUTATION_TOKEN", "NO_SUCH_VARIABLE", "NO_SUCH_VARIABLE"),
        ("request.json", "absent.json", "absent.json"),
        ("ttl_ms = 3600000", "ttl_ms = 0", "must be positive"),
        ('rules = "corrected"', 'rules = "best"', "best"),
        ('"activities-retry"', '"activities"', "may share a location"),
    ],
)
def test_rejects_invalid_settings_files(spark, tmp_path, old, new, complaint):
    (tmp_path / "request.json").write_text('"%DOMAIN%"')
    (tmp_path / "faulty.toml").write_text(
        SAMPLE_CONFIG_PATH.read_text().replace(old, new)
    )
    with pytest.raises(SettingsError, match=complaint):
        load_settings(spark, str(tmp_path / "faulty.toml"))


def test_rejects_incomplete_settings_objects(spark, empty_archive, out):
    settings = Settings.for_archive(Archive(spark, empty_archive), out)
    for overrides in ({"service": None}, {"state_dir": ""}, {"clock": Clock.ARRIVAL}):
        with pytest.raises(SettingsError):
            replace(settings, **overrides)
    with pytest.raises(SettingsError, match="dlq"):
        replace(settings.topics, dlq=None)


@pytest.fixture
def settings_file(spark, archive, tmp_path):
    """Write a settings file for JSON topics with one activity whose domain is uncached and clean."""
    inputs = {
        "source": activity_message("a.test"),
        "lookup": verdict_message("a.test", None),
    }
    for name, row in inputs.items():
        messages_df = make_dataframe(spark, topic(row), schemas.MESSAGE)
        Topic(f"{tmp_path}/{name}", "json").publish(messages_df, "old")
    roles = ("source", "lookup", "dest", "retry", "dlq", "rejects")
    lines = [
        f'state_dir = "{tmp_path}/state"',
        f'service.replies = "{archive(service_replies=[make_reply("a.test")])}/service_replies.parquet"',
        'topics.format = "json"',
        *(f'topics.{role} = "{tmp_path}/{role}"' for role in roles),
    ]
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("\n".join(lines))
    return settings_path


@pytest.mark.parametrize(
    "command",
    [["enrich"], ["retry"], ["day", "2024-03-01"], ["serve", "--until-caught-up"]],
)
def test_each_command_enriches_json_topics_and_writes_back_to_changelog(
    spark, settings_file, tmp_path, command
):
    cli.main([command[0], str(settings_file), *command[1:]])
    assert Topic(f"{tmp_path}/dest", "json").read(spark).count() == 1
    writeback_row = (
        Topic(f"{tmp_path}/lookup", "json").read(spark).filter("src_offset = 1").first()
    )
    assert '"suspect":false' in writeback_row.value


def test_status_prints_counters_and_sweep_expires_verdicts_after_stream_stops(
    spark, settings_file, tmp_path, capsys
):
    cli.main(["serve", str(settings_file), "--until-caught-up"])
    final_counters = capsys.readouterr().out
    cli.main(["status", str(settings_file)])
    assert capsys.readouterr().out == final_counters

    with pytest.raises(SystemExit):
        cli.main(["sweep", str(settings_file)])
    settings_file.write_text(
        settings_file.read_text() + "\ncache = { ttl_ms = 1, sweep_ms = 1 }"
    )
    cli.main(["sweep", str(settings_file)])
    changelog_df = Topic(f"{tmp_path}/lookup", "json").read(spark)
    assert values(changelog_df, "src_offset", "msg_key", "value")[2:] == [
        (2, "a.test", None)
    ]


def test_runs_job_by_name_with_parameters(archive, out, capsys):
    archive_dir = archive(
        activity_history=topic(activity("a.test"), activity("b.test"))
    )
    cli.main(["run", "cache_warmup_plan", archive_dir, "per_second=1", "--result", out])
    assert sorted(row["send_second"] for row in read_parquet_rows(out)) == [0, 1]
    with pytest.raises(SystemExit):
        cli.main(["run", "cache_warmup_plan", archive_dir, "speed=1"])
    assert "takes: start_ms, ttl_ms, per_second" in capsys.readouterr().err


def test_every_job_is_listed_and_documented(capsys):
    cli.main(["jobs"])
    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (ROOT / "README.md").read_text()
    assert listed_jobs == list(catalog.jobs())
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []
