"""Read exports and tables, and publish results."""
