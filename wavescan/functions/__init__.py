"""Column expressions (decoding, time arithmetic, path handling) used by the operators."""
