"""Duplicate detection: exact duplicates, near-duplicates, repeated passages and similar vectors."""
