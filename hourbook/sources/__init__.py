"""Schemas, input and output tables, and raw API responses."""
