"""Structured Streaming versions of the scan and of the manifest counts."""
