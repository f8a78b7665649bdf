"""End-to-end batch jobs that read inputs, run the operators and write tables."""
