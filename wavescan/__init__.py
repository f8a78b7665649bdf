"""Waveform export scanning on Spark.

Finds the monitor channels whose mean lies in a configured range (0-25 mmHg by default,
plausible intracranial pressure), reports how much such signal each export file, patient
encounter and care location holds, quarantines bad files, and maintains the stored scan
results (merge, deduplicate, compare, cohort reports, sample series).
"""
