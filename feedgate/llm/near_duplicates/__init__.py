"""Near-duplicate detection by weighted MinHash over TF-IDF shingles."""
