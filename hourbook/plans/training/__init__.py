"""Training, validating and tuning the project classifier."""
