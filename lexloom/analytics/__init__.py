"""Corpus-level reports on vocabulary, sentiment, named entities and run costs."""
