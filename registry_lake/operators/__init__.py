"""DataFrame-to-DataFrame operations on the lake's tables."""
