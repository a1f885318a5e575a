"""Schemas, readers and writers for provider files, stored tables and published documents."""
