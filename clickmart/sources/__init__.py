"""Declared schemas, validated readers, ingest jobs and sinks."""
