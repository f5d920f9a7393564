"""DataFrame building blocks: keys, dimensions, version merges, rule checks and profiles."""
