"""Configuration shared by the feed job, the enrichment service and the lookup worker.

See ``examples/deployment.toml`` for a description of every setting.
"""

import json
import posixpath
import re
import tomllib
from collections.abc import Mapping
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin import schemas
from warmjoin.functions.frames import REQUEST_SCHEMA_ID
from warmjoin.session import parse_byte_size
from warmjoin.sources import files
from warmjoin.sources.avro import RecordSchema, avro_log
from warmjoin.sources.inbox import Inbox, TextInbox
from warmjoin.sources.store import Log
from warmjoin.sources.topics import RecordLayout, Topic
from warmjoin.streaming.retention import RetentionPolicy

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

_EVENT = RecordSchema("Event", "address STRING NOT NULL, eventtype STRING NOT NULL")
_RESPONSE = RecordSchema(
    "Response", f"address STRING NOT NULL, {schemas.COORDINATES_SCHEMA}"
)
_ENRICHED = RecordSchema(
    "Enriched",
    f"address STRING NOT NULL, eventtype STRING, {schemas.COORDINATES_SCHEMA}",
)
_CHANGE = f"{schemas.RESPONSES}, deleted BOOLEAN"

# Reader options that limit the micro-batch size, lowercased for case-insensitive matching.
_BATCH_LIMITS = {"maxbytespertrigger", "maxfilespertrigger", "maxoffsetspertrigger"}

# Logs exchanged between jobs. Each can be backed by a directory or a topic.
LAYOUTS = {
    "events": RecordLayout(schemas.EVENTS, "event_id", None, _EVENT),
    "requests": RecordLayout(schemas.REQUESTS, "seq", "record_key", None),
    "responses": RecordLayout(
        f"{schemas.RESPONSES}, record_key STRING", "seq", "record_key", _RESPONSE
    ),
    "pending": RecordLayout(
        f"{schemas.EVENTS}, {schemas.COORDINATES_SCHEMA}",
        "event_id",
        "address",
        _ENRICHED,
    ),
    "cache_changes": RecordLayout(
        f"{_CHANGE}, answered_ts TIMESTAMP_NTZ", "seq", "address", _RESPONSE
    ),
    "outside_changes": RecordLayout(_CHANGE, "seq", "address", _RESPONSE),
    "enriched": RecordLayout(schemas.ENRICHED, "event_id", "address", _ENRICHED),
}

# Logs for raw input, dead-letter records and service metrics. These are never backed by topics.
FOLDER_LOGS = {
    "lines": schemas.EVENT_LINES,
    "bad_lines": f"{schemas.EVENT_LINES}, reason STRING, file STRING",
    "bad_records": "seq BIGINT, ts TIMESTAMP_NTZ, log STRING, frame BINARY, reason STRING",
    "bad_events": schemas.EVENTS,
    "expired": schemas.EVENTS,
    "bad_requests": f"{schemas.REQUESTS}, reason STRING",
    "failed_lookups": (
        "seq BIGINT, ts TIMESTAMP_NTZ, record_key STRING, address STRING, status STRING, error STRING"
    ),
    "stage_counts": "stage STRING, row_count BIGINT",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``15m``, ``72h`` or ``7d``."""
    match = re.fullmatch(r"([0-9]+)([smhd])", text)
    if not match:
        raise ValueError(f"not a duration: {text}")
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


class Config:
    """A parsed configuration file. Relative paths are resolved against the file's directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = posixpath.dirname(path) or "."
        self.settings = tomllib.loads(files.read_text(spark, path))
        if (
            unknown_logs := self.section("logs").keys()
            - LAYOUTS.keys()
            - FOLDER_LOGS.keys()
        ):
            raise ValueError(f"{path} names unknown logs: {sorted(unknown_logs)}")

    def section(self, name: str) -> dict[str, Any]:
        """Return a section's settings, or an empty dict if the section is missing."""
        return self.settings.get(name, {})

    def locate(self, location: str) -> str:
        """Resolve a configured location to a path or URI that Spark can open."""
        return location if ":" in location else posixpath.join(self.folder, location)

    def state_folder(self, job: str) -> str:
        """Return the directory for a job's checkpoint and state tables."""
        return self.locate(self.section(job).get("state", f"{job}_state"))

    def retention(self) -> RetentionPolicy:
        """Return the retention policy for the service's state."""
        settings = self.section("retention")
        durations = {
            name: duration(value)
            for name, value in settings.items()
            if isinstance(value, str)
        }
        return RetentionPolicy(**settings | durations)

    def log(self, name: str) -> Log | Topic | Inbox | TextInbox:
        """Open a log at its configured location, defaulting to a directory named after the log."""
        schema = FOLDER_LOGS.get(name) or LAYOUTS[name].schema
        match log_config := self._entry(name):
            case {"inbox": path}:
                return Inbox(self.spark, self.locate(path), schema)
            case {"text": path} if name == "lines":
                return TextInbox(self.spark, self.locate(path))
            case {"topic": topic} if name in LAYOUTS:
                options = dict(self.section("broker"))
                connector = options.pop("connector", Topic.connector)
                return Topic(
                    self.spark,
                    topic,
                    LAYOUTS[name],
                    options,
                    log_config.get("schema_id"),
                    connector,
                )
            case {"path": path, "format": "avro"} if name in LAYOUTS:
                return avro_log(
                    self.spark, self.locate(path), _file_record_schema(name)
                )
            case {"path": path} if log_config.get("format", "parquet") == "parquet":
                return Log(self.spark, self.locate(path), schema)
        raise ValueError(f"the log {name} cannot be kept as {log_config}")

    def read_stream(self, name: str) -> DataFrame:
        """Stream a log from its earliest record, using its configured reader ``options``."""
        return self.log(name).read_stream(**self._options(name))

    def read_backlog(self, name: str) -> DataFrame:
        """Like :meth:`read_stream`, but each micro-batch reads all available records."""
        options = {
            key: value
            for key, value in self._options(name).items()
            if key.lower() not in _BATCH_LIMITS
        }
        log = self.log(name)
        if isinstance(log, Inbox):
            options["bounded"] = False
        return log.read_stream(**options)

    def byte_limit(self, name: str) -> int | None:
        """Return a log's ``maxBytesPerTrigger`` reader option in bytes, or None if unset."""
        limit = self._options(name).get("maxBytesPerTrigger")
        return limit and parse_byte_size(self.spark, str(limit))

    def request_schema_id(self) -> int:
        """Return the schema ID used in request frame headers."""
        return self._entry("requests").get("schema_id", REQUEST_SCHEMA_ID)

    def _options(self, name: str) -> dict[str, Any]:
        return self._entry(name).get("options", {})

    def _entry(self, name: str) -> dict[str, Any]:
        log_config = self.section("logs").get(name, name)
        return {"path": log_config} if isinstance(log_config, str) else log_config


def read_log(
    spark: SparkSession, config_file: str, *, log: str, from_position: int | None = None
) -> DataFrame:
    """Read one of a deployment's logs, optionally starting at ``from_position`` (inclusive)."""
    records = Config(spark, config_file).log(log).read()
    position = F.col(records.columns[0])
    return (
        records if from_position is None else records.filter(position >= from_position)
    )


def _file_record_schema(name: str) -> RecordSchema:
    """Build the Avro schema for a log's full row, keeping the message value's required fields."""
    layout = LAYOUTS[name]
    required = {layout.position, "ts", *(layout.value.required if layout.value else ())}
    fields = [
        f"{f} NOT NULL" if f.split()[0] in required else f
        for f in layout.schema.split(", ")
    ]
    return RecordSchema(name, ", ".join(fields))


def create_config(
    spark: SparkSession,
    directory: str,
    file_name: str = "deployment.toml",
    **sections: Mapping[str, Any],
) -> str:
    """Create a config file if it is missing and return its path. Logs default to ``directory``."""
    path = f"{directory}/{file_name}"
    if not files.exists(spark, path):
        logs = {name: name for name in (*LAYOUTS, *FOLDER_LOGS)} | dict(
            sections.get("logs", {})
        )
        lines = []
        for section_name, settings in {**sections, "logs": logs}.items():
            lines += [f"[{section_name}]", *_format_toml_assignments(settings), ""]
        files.create_text(spark, path, "\n".join(lines))
    return path


def _format_toml_assignments(settings: Mapping[str, Any]) -> list[str]:
    return [
        f"{key if key.isidentifier() else _to_toml_value(key)} = {_to_toml_value(value)}"
        for key, value in settings.items()
    ]


def _to_toml_value(value: Any) -> str:
    if isinstance(value, Mapping):
        return "{ " + ", ".join(_format_toml_assignments(value)) + " }"
    return json.dumps(value, ensure_ascii=False)
