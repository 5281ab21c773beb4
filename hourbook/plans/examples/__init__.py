"""Labelled examples and their encoding."""
