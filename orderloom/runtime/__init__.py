"""Sessions, shared scratch storage and concurrent Spark jobs."""
