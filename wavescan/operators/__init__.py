"""DataFrame-to-DataFrame operators: the summary pipeline and the reports built on it."""
