"""DataFrame operators that Spark lacks, or whose built-in version processes a whole group in one task."""
