"""Readers and writers: tables, review CSV files and text sinks."""
