"""Text operators for preparing language-model training corpora: search, deduplication, scoring, mixing, encoding."""
