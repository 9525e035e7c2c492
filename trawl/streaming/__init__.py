"""Structured Streaming: sources, windowed and keyed-state aggregations, and idempotent sinks."""
