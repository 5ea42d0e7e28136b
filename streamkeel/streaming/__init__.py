"""Structured Streaming forms: replayed sources, stateful processors, exactly-once sinks."""
