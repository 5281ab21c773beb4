"""Predictions and monitoring reports for the stored models."""
