"""Data quality checks that validate staging, feed deliveries and stored tables against star schema constraints."""
