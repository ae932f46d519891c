"""Enrichment job configuration: topics, state directory, reputation service and cache."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields
from enum import StrEnum
from functools import partial
from pathlib import Path
from string import Template
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from verdictflow import schemas
from verdictflow.functions.replies import Rules
from verdictflow.operators.expiry import Expiry
from verdictflow.operators.routing import (
    DEFAULT_ROUTING,
    DEST,
    DLQ,
    REJECT,
    RETRY,
    Routing,
)
from verdictflow.sources.archive import Archive
from verdictflow.sources.clients import HttpClient
from verdictflow.sources.service import (
    RecordedService,
    RemoteService,
    ReputationService,
)
from verdictflow.sources.topics import KAFKA, Topic


class SettingsError(ValueError):
    """Raised when settings are missing or invalid."""


class Clock(StrEnum):
    """Time source for streaming cache eviction: wall-clock time or per-domain arrival time."""

    WALL = "wall"
    ARRIVAL = "arrival"


def output_topics(folder: str) -> dict[str, Topic]:
    """Return one output topic per route, each in a subdirectory of ``folder``."""
    return {
        DEST: Topic(f"{folder}/dest"),
        RETRY: Topic(f"{folder}/retry"),
        DLQ: Topic(f"{folder}/dlq"),
        REJECT: Topic(f"{folder}/rejects", schema=schemas.QUARANTINED_MESSAGE_SCHEMA),
    }


@dataclass(frozen=True)
class Topics:
    """The two input and five output topics. ``writeback`` is usually the same as ``lookup``."""

    source: Topic
    lookup: Topic
    dest: Topic
    retry: Topic
    dlq: Topic
    rejects: Topic
    writeback: Topic

    def __post_init__(self) -> None:
        topics = {role.name: getattr(self, role.name) for role in fields(self)}
        missing = [
            role for role, topic in topics.items() if not isinstance(topic, Topic)
        ]
        if missing:
            raise SettingsError(f"missing topics: {', '.join(missing)}")
        if self.feeds_back:
            del topics["writeback"]
        if len({topic.location for topic in topics.values()}) < len(topics):
            raise SettingsError(
                "only the lookup and writeback topics may share a location"
            )

    @property
    def outputs(self) -> dict[str, Topic]:
        """Output topics keyed by route."""
        return {DEST: self.dest, RETRY: self.retry, DLQ: self.dlq, REJECT: self.rejects}

    @property
    def feeds_back(self) -> bool:
        """Whether fetched verdicts are written back to the changelog that populates the cache."""
        return self.writeback.location == self.lookup.location

    @classmethod
    def writing_to(cls, folder: str, source: Topic, lookup: Topic) -> "Topics":
        """Build topics from the two inputs, with each output in a subdirectory of ``folder``."""
        outputs = output_topics(folder)
        return cls(
            source=source,
            lookup=lookup,
            dest=outputs[DEST],
            retry=outputs[RETRY],
            dlq=outputs[DLQ],
            rejects=outputs[REJECT],
            writeback=Topic(f"{folder}/verdicts"),
        )


@dataclass(frozen=True)
class Settings:
    """Configuration for one enrichment job.

    ``expiry`` and ``clock`` apply only to streaming. By default, cache entries never expire.
    """

    topics: Topics
    state_dir: str
    service: ReputationService
    rules: Rules = Rules.CORRECTED
    routing: Routing = DEFAULT_ROUTING
    expiry: Expiry | None = None
    clock: Clock = Clock.WALL
    name: str | None = None

    def __post_init__(self) -> None:
        missing = [
            name
            for name in ("topics", "state_dir", "service")
            if not getattr(self, name)
        ]
        if missing:
            raise SettingsError(f"missing settings: {', '.join(missing)}")
        if self.clock == Clock.ARRIVAL and self.expiry is None:
            raise SettingsError(
                "the arrival clock needs a time to live and a sweep period"
            )
        if self.clock == Clock.ARRIVAL and self.routing.hit_rule:
            raise SettingsError("a hit rule cannot be used with the arrival clock")

    def require_no_expiry(self) -> None:
        """Raise if cache expiry is configured, since a batch run would silently ignore it."""
        if self.expiry is not None:
            raise SettingsError(
                "nothing expires in a batch run; leave out the cache settings"
            )

    @classmethod
    def for_archive(
        cls, archive: Archive, folder: str, source: Topic | None = None, **others: Any
    ) -> "Settings":
        """Build settings that enrich an archive's pending activities and write to ``folder``.

        The service defaults to the archive's recorded replies.
        """
        source = source or archive.topic("activity_messages")
        topics = Topics.writing_to(folder, source, archive.topic("verdict_messages"))
        others.setdefault("service", RecordedService(archive.table("service_replies")))
        return cls(topics, f"{folder}/state", **others)


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Read settings from a TOML file; ``conf/enrichment.toml`` shows every entry."""
    config_path = Path(path)
    try:
        config = tomllib.loads(config_path.read_text(encoding="utf-8"))
        optional = {"name", "rules", "routing", "cache"}
        _validate_keys(config, "", {"state_dir", "topics", "service"}, optional)
        routing = config.get("routing", {})
        _validate_keys(
            routing, "routing.", set(), {field.name for field in fields(Routing)}
        )
        cache = dict(config.get("cache", {}))
        if "cache" in config:
            _validate_keys(cache, "cache.", {"ttl_ms", "sweep_ms"}, {"clock"})
        clock = Clock(cache.pop("clock", Clock.WALL))
        return Settings(
            topics=_parse_topics(config["topics"]),
            state_dir=config["state_dir"],
            service=_build_service(spark, config["service"], config_path.parent),
            rules=Rules(config.get("rules", Rules.CORRECTED)),
            routing=Routing(**routing),
            expiry=Expiry(**cache) if cache else None,
            clock=clock,
            name=config.get("name"),
        )
    except (OSError, TypeError, ValueError) as error:
        raise SettingsError(f"{path}: {error}") from error


def _validate_keys(
    config: Mapping, section: str, required: set[str], optional: set[str]
) -> None:
    errors = [
        f"{section}{name} is missing" for name in sorted(required - config.keys())
    ]
    unknown_keys = config.keys() - required - optional
    errors += [f"{section}{name} is not a setting" for name in sorted(unknown_keys)]
    if errors:
        raise SettingsError("; ".join(errors))


def _parse_topics(config: Mapping) -> Topics:
    roles = {role.name for role in fields(Topics)}
    _validate_keys(
        config, "topics.", roles - {"writeback"}, {"writeback", "format", "options"}
    )

    def parse_topic(role: str) -> Topic:
        entry = config.get(role, config["lookup"])
        topic_config = {"location": entry} if isinstance(entry, str) else entry
        _validate_keys(
            topic_config, f"topics.{role}.", {"location"}, {"format", "options"}
        )
        topic_format = topic_config.get("format", config.get("format", "parquet"))
        options = _expand_env_vars(
            {**config.get("options", {}), **topic_config.get("options", {})}
        )
        if topic_format == KAFKA and "kafka.bootstrap.servers" not in options:
            raise SettingsError(
                f"topics.{role} needs the option kafka.bootstrap.servers"
            )
        schema = (
            schemas.QUARANTINED_MESSAGE_SCHEMA if role == "rejects" else schemas.MESSAGE
        )
        return Topic(topic_config["location"], topic_format, options, schema)

    return Topics(**{role: parse_topic(role) for role in sorted(roles)})


def _build_service(
    spark: SparkSession, config: Mapping, base_dir: Path
) -> ReputationService:
    if "replies" in config:
        _validate_keys(config, "service.", {"replies"}, set())
        return RecordedService(
            spark.read.schema(schemas.REPLY_SCHEMA).parquet(config["replies"])
        )
    optional = {"headers", "timeout_s", "requests_per_second", "tasks"}
    _validate_keys(config, "service.", {"url", "template_path"}, optional)
    url = _expand_env_vars({"url": config["url"]})["url"]
    if urlsplit(url).scheme not in ("http", "https") or not urlsplit(url).hostname:
        raise SettingsError("service.url must be an http or https address")
    headers = _expand_env_vars(config.get("headers", {}))
    return RemoteService(
        connect=partial(HttpClient, url, headers, config.get("timeout_s", 10)),
        template=(base_dir / config["template_path"]).read_text(encoding="utf-8"),
        requests_per_second=config.get("requests_per_second"),
        tasks=config.get("tasks"),
    )


def _expand_env_vars(values: Mapping[str, Any]) -> dict[str, str]:
    """Expand ``${NAME}`` from the environment so secrets can stay out of the config file."""
    try:
        return {
            key: Template(str(value)).substitute(os.environ)
            for key, value in values.items()
        }
    except KeyError as missing_var:
        raise SettingsError(f"environment variable {missing_var} is not set") from None
