"""DataFrame operators: labelling, deduplication, quality checks and reports."""
