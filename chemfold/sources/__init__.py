"""Readers and writers: SQLite, SDF, stage tables, TFRecord, publishing."""
