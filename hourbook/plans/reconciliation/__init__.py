"""Reconciliation of calendar events with time entries."""
