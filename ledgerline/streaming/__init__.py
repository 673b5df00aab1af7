"""Structured Streaming jobs over landed feed exports."""
