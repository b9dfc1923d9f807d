"""Batch jobs that read from the given paths and write tables or files."""
