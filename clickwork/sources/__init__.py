"""Readers and writers: stored tables, text logs, queue records and sinks."""
