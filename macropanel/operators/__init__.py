"""DataFrame-to-DataFrame building blocks: alignment, gap filling, checks, ranking, ordered scans and graphs."""
