"""Readers and writers for input tables, raw releases, stored tables and published editions."""
