"""Tests for the Kafka transport, using a fake source with the connector's options and columns."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import datasource

from moodwire.sources.transports import KafkaTopic, open_transport
from moodwire.streaming.runner import StreamSettings
from moodwire.streaming.scoring import score_to_topic
from tests.support import at, payload, rows


@pytest.fixture
def published(spark, tmp_path, monkeypatch):
    """Register a fake Kafka data source that serves three messages for any topic.

    Return a function that reads the messages published to a given topic.
    """
    records = [(2, offset, at(offset), payload(f"p{offset}")) for offset in range(3)]
    output_dir = str(tmp_path)

    class Reader(datasource.DataSourceReader):
        def read(self, partition):
            return iter(records)

    class StreamReader(datasource.SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.start = json.loads(options["startingOffsets"])[options["subscribe"]]

        def initialOffset(self):
            return self.start

        def read(self, start):
            return iter(records[start["2"] :]), {"2": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(records[start["2"] : end["2"]])

    class Writer(datasource.DataSourceWriter):
        def __init__(self, options):
            self.topic = options["topic"]

        def write(self, messages):
            lines = b"".join(bytes(value) + b"\n" for (value,) in messages)
            Path(output_dir, f"{self.topic}-{uuid.uuid4()}").write_bytes(lines)
            return datasource.WriterCommitMessage()

    class Broker(datasource.DataSource):
        @classmethod
        def name(cls):
            return "stand_in_broker"

        def schema(self):
            return "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"

        def reader(self, schema):
            return Reader()

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            assert not overwrite
            return Writer(self.options)

    spark.dataSource.register(Broker)
    monkeypatch.setattr(KafkaTopic, "format", Broker.name())
    return lambda topic: [
        json.loads(line)
        for file in tmp_path.glob(f"{topic}-*")
        for line in file.open("rb")
    ]


def test_batch_read_returns_all_topic_messages(spark, published):
    actual = rows(open_transport(spark, "kafka://broker:9092/posts").read())
    assert actual[1] == ("topic", 2, 1, None, at(1), payload("p1")) and len(actual) == 3


def test_score_to_topic_publishes_scores_from_starting_offset(
    spark, published, scorer, tmp_path
):
    source, sink = (
        open_transport(spark, f"kafka://broker:9092/{name}") for name in ("in", "out")
    )
    settings = StreamSettings(str(tmp_path / "checkpoint"), start={2: 1}, drain=True)
    score_to_topic(source, scorer, sink, settings).awaitTermination()
    scores = {message["id"]: message["sentiment_score"] for message in published("out")}
    assert scores == {"p1": 0.4588, "p2": 0.4588}
