"""Continuous loading of saved responses with Structured Streaming."""
