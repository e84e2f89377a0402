"""Sources and sinks: topic dumps, Kafka, JSON message folders, per-window stores."""

from tickflow.sources.tables import read_table, work_dir
from tickflow.sources.topics import (
    kafka_stream_reader,
    read_message_folder,
    read_topic_stream,
    stage_replay,
)
from tickflow.sources.sinks import (
    kafka_topic,
    mongodb_collections,
    mongodb_writer_options,
    read_window_store,
    write_message_folder,
    write_by_window,
)

__all__ = [
    "read_table",
    "work_dir",
    "kafka_stream_reader",
    "read_message_folder",
    "read_topic_stream",
    "stage_replay",
    "kafka_topic",
    "mongodb_collections",
    "mongodb_writer_options",
    "read_window_store",
    "write_message_folder",
    "write_by_window",
]
