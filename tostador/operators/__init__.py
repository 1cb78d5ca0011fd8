"""DataFrame -> DataFrame building blocks; each takes column names as arguments."""
