"""A fake data source for tests, with the columns and options of Spark's Kafka connector.

The bootstrap server is a directory, and each topic is a file in it with one message per line.
"""

import json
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


class StandInConnector(DataSource):
    def schema(self):
        return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

    def reader(self, schema):
        return _Reader(self._messages())

    def streamReader(self, schema):
        return _StreamReader(self._messages())

    def writer(self, schema, overwrite):
        return _Writer(self._file("topic"), self.options["kafka.client.id"])

    def _file(self, option):
        return Path(self.options["kafka.bootstrap.servers"], self.options[option])

    def _messages(self):
        lines = self._file("subscribe").read_bytes().splitlines()
        arrival_time = datetime(2025, 1, 1, tzinfo=UTC)
        return [
            (None, line, 0, offset, arrival_time) for offset, line in enumerate(lines)
        ]


class _Reader(DataSourceReader):
    def __init__(self, messages):
        self._messages = messages

    def read(self, partition):
        return iter(self._messages)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, messages):
        self._messages = messages

    def initialOffset(self):
        return {"offset": 0}

    def latestOffset(self):
        return {"offset": len(self._messages)}

    def partitions(self, start, end):
        return [InputPartition(slice(start["offset"], end["offset"]))]

    def read(self, partition):
        return iter(self._messages[partition.value])


class _Writer(DataSourceWriter):
    def __init__(self, file, client):
        self._file, self._client = file, client

    def write(self, rows):
        for row in rows:
            message = {
                "client": self._client,
                **{name: value.decode() for name, value in row.asDict().items()},
            }
            with self._file.open("a") as topic_file:
                print(json.dumps(message), file=topic_file)
        return WriterCommitMessage()
