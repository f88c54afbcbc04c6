"""Readers for the tables, the message topic and plain log files."""

from clickledger.sources.tables import RECORD_SCHEMA, read_table
from clickledger.sources.topic import (publish_lines, read_records, read_text_lines,
                                       record_values, topic_stream)

__all__ = ["RECORD_SCHEMA", "read_table", "read_records", "read_text_lines", "record_values",
           "topic_stream", "publish_lines"]
