"""Batch jobs that keep stored tables and documents up to date."""
