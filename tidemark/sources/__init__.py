"""Readers and writers: declared schemas, Parquet tables, JDBC, message topics, staged replays, generated
tables and streams, and sinks."""
