"""Shared utilities for corpus operators: Arrow batches, word hashing and skew-resistant joins."""
