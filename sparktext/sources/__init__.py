"""Readers and writers with explicit schemas, and lexicon loading."""
