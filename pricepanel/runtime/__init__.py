"""Spark runtime utilities for all jobs: sessions, file system access and shared scratch space."""
