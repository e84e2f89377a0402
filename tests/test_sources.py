"""Sources and sinks: connector options, replay staging, message folders."""

import os

import pytest
from pyspark.sql import DataFrameWriter, functions as F

from tickflow.sources.sinks import kafka_topic, mongodb_collections, write_message_folder
from tickflow.sources.topics import read_message_folder, read_topic_stream, stage_replay


@pytest.fixture()
def saved(monkeypatch):
    """Formats and options of the writes that go to no path, which are noted instead of done."""
    calls, made = [], {}
    set_format, set_options, save = DataFrameWriter.format, DataFrameWriter.options, DataFrameWriter.save

    def note_format(self, source):
        made.setdefault(id(self), {})["format"] = source
        return set_format(self, source)

    def note_options(self, **options):
        made.setdefault(id(self), {}).update(options)
        return set_options(self, **options)

    def note_save(self, path=None, **kwargs):
        if path is not None:
            return save(self, path, **kwargs)
        calls.append({**made.pop(id(self)), "rows": [row.asDict() for row in self._df.collect()]})

    monkeypatch.setattr(DataFrameWriter, "format", note_format)
    monkeypatch.setattr(DataFrameWriter, "options", note_options)
    monkeypatch.setattr(DataFrameWriter, "save", note_save)
    return calls


def test_messages_go_to_a_kafka_topic(spark, saved):
    kafka_topic("broker:9092", "scores")(spark.createDataFrame([("a", 1)], "value STRING, n INT"))
    assert saved == [{"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "topic": "scores", "rows": [{"value": "a"}]}]


def test_rows_go_to_the_collection_that_they_name(spark, saved):
    rows = spark.createDataFrame([("30s", "short", 1), ("1h", "long", 1)], "window STRING, collection STRING, batch_id INT")
    mongodb_collections("mongodb://host", "prices", ["short", "long"])(rows)
    assert [(call["format"], call["database"], call["collection"], call["rows"]) for call in saved] == [
        ("mongodb", "prices", "short", [{"window": "30s"}]), ("mongodb", "prices", "long", [{"window": "1h"}]),
    ]
    assert all(call["idFieldList"] == "window,timestamp,symbol" and call["operationType"] == "update" for call in saved)


def test_replay_files_follow_their_batches(spark, scratch_dir, sf_small):
    records = spark.read.parquet(f"{sf_small}/tick_messages.parquet")
    stage_replay(records, f"{scratch_dir}/replay", F.floor(F.col("offset") / 500))
    files = spark.read.parquet(f"{scratch_dir}/replay").select(F.input_file_name().alias("f"), "offset")
    bounds = files.groupBy("f").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count("*").alias("n")).collect()
    by_age = sorted(bounds, key=lambda r: os.stat(r.f.replace("file://", "")).st_mtime_ns)
    assert len(by_age) > 5 and all(r.lo // 500 == r.hi // 500 for r in by_age)
    assert all(a.hi < b.lo for a, b in zip(by_age, by_age[1:]))
    assert sum(r.n for r in by_age) == records.count()
    assert read_topic_stream(spark, f"{scratch_dir}/replay", max_files_per_trigger=1).isStreaming


def test_message_folder_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([('{"a":1}',), ('{"a":2}',)], "value STRING")
    write_message_folder(df, f"{scratch_dir}/m")
    assert sorted(r.value for r in read_message_folder(spark, f"{scratch_dir}/m").collect()) == ['{"a":1}', '{"a":2}']
