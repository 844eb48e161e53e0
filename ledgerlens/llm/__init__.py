"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and packing.

Operators take DataFrames with the columns listed in their docstrings, usually ``doc_id`` and ``text``.
They select those columns first, so extra columns are ignored and cannot cause name collisions. Empty input
produces an empty result. Nothing else in the library imports this package.
"""
