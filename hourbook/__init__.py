"""Reconcile calendars with time tracking, predict each meeting's project and log the missing time."""

__version__ = "0.1.0"
