"""Operators that prepare text for training language models: cleaning, deduplication,
decontamination, classification, packing and vector search."""
