"""Batch jobs that write tables, publish messages or call external services."""
