"""Fake data source with the Kafka connector's columns and options. Each topic is a JSON Lines file."""

import json
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)


class FolderBroker(DataSource):
    def schema(self):
        return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

    def reader(self, schema):
        return TopicReader(Path(self.options["folder"], self.options["subscribe"]))

    def streamReader(self, schema):
        return TopicStreamReader(
            Path(self.options["folder"], self.options["subscribe"])
        )

    def writer(self, schema, overwrite):
        return TopicWriter(Path(self.options["folder"], self.options["topic"]))


def read_topic_records(topic_path: Path) -> list[tuple]:
    """Read all records in a topic as tuples matching the data source schema."""
    lines = topic_path.read_text().splitlines() if topic_path.exists() else []
    return [
        (
            None if key is None else bytes(key),
            bytes(value),
            0,
            offset,
            datetime.fromisoformat(timestamp),
        )
        for offset, (key, value, timestamp) in enumerate(map(json.loads, lines))
    ]


@dataclass
class TopicReader(DataSourceReader):
    topic: Path

    def read(self, partition):
        yield from read_topic_records(self.topic)


@dataclass
class TopicStreamReader(DataSourceStreamReader):
    topic: Path

    def initialOffset(self):
        return {"next": 0}

    def latestOffset(self):
        return {"next": len(read_topic_records(self.topic))}

    def partitions(self, start, end):
        return [InputPartition(slice(start["next"], end["next"]))]

    def read(self, partition):
        yield from read_topic_records(self.topic)[partition.value]


@dataclass
class TopicCommitMessage(WriterCommitMessage):
    lines: list[str]


@dataclass
class TopicWriter(DataSourceWriter):
    topic: Path

    def write(self, rows):
        now = datetime.now(UTC).isoformat()
        return TopicCommitMessage(
            [json.dumps([row.key, row.value, now], default=list) for row in rows]
        )

    def commit(self, messages):
        with self.topic.open("a") as file:
            file.writelines(
                line + "\n" for message in messages for line in message.lines
            )
