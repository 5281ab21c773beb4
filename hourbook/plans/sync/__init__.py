"""Batch jobs that create missing time entries."""
