"""Readers for topic records and stored tables."""

from docstream.sources.feed import (
    FEED_COLUMNS,
    FEED_SCHEMA,
    POSITION,
    decode,
    distinct_positions,
    read_message_files,
    read_table,
    read_topics,
    subscribe,
    topic_list,
)

__all__ = [
    "FEED_COLUMNS",
    "FEED_SCHEMA",
    "POSITION",
    "decode",
    "distinct_positions",
    "read_message_files",
    "read_table",
    "read_topics",
    "subscribe",
    "topic_list",
]
