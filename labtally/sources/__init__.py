"""Readers and writers: declared table schemas, delivered file formats and sinks."""
