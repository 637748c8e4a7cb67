"""Batch jobs to import releases, train models and publish estimates, separately or end to end."""
