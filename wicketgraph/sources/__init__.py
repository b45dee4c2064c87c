"""Readers and writers: raw match files and archives, the delivery table, the JSON reports."""
