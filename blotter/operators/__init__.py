"""DataFrame operators: cleaning, linking, metrics, grid and quality rules."""
