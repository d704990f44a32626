"""Batch jobs: load, profile, migrate, publish the marts, or run all four end to end."""
