"""Readers and writers: tables, text files, streams and sinks."""
