"""Column expressions and the fixed values the cleaning and normalization rules use."""
