"""Readers and writers: manifest CSV, message tables, per-file exports, stored summaries."""
