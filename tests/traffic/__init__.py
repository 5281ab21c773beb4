"""Tests for shuffle volume when tables are too large to broadcast."""
