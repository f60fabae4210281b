"""Structured Streaming pieces: event time and watermarks, keyed running aggregates, results maintained per
micro-batch in versioned tables, routing to several sinks."""
