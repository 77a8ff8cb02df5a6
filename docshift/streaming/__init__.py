"""Continuous loads and diagnostics on Structured Streaming."""
