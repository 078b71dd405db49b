"""Readers and writers: input tables, workbooks, CSV exchange, the snapshot store."""
