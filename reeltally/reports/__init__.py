"""Read-only reports on the exports, the vocabulary and the stored tables."""
