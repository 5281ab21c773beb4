"""Building blocks that keep a job's tasks small when one key holds a large share of the rows."""
