"""Table-level building blocks: fuzzy search, ordered first values, clustering, merges."""
