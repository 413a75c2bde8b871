"""Streaming: running queries to completion, fan-out, windows and state."""
