"""Readers and writers: stored tables, landed CSV files, file trees, API payloads, JDBC."""
