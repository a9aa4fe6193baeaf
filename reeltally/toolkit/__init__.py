"""Domain-independent utilities for large and skewed datasets."""
