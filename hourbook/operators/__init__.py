"""DataFrame-to-DataFrame transformations. These do not write to tables."""
