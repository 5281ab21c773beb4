"""Calendar events: loading, merging, features and recurring series."""
