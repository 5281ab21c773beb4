"""Tests for the hourbook library."""
