"""DataFrame operators of the baseline report, composed from built-in Spark operations."""
