"""Text jobs for a language-model corpus: cleaning, deduplication, scoring, formatting and mixing."""
