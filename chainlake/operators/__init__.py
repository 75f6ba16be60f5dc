"""DataFrame-in, DataFrame-out operators over chain index tables."""
