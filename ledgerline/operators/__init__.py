"""DataFrame -> DataFrame building blocks, grouped by domain."""
