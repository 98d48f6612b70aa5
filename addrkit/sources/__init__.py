"""Readers and writers: stored tables, CSV and text files, ZIP archives, per-state sinks."""
