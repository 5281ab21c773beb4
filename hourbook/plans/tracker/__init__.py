"""Time entries: loading, merging and audits."""
