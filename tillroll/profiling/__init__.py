"""Data profiling and quality metrics for raw staging data, before cleaning."""
