"""DataFrame-to-DataFrame steps: lookups, matrix, shares, split, positions and reports."""
