"""Scheduled sync windows and gaps in their coverage."""
