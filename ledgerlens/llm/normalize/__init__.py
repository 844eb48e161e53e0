"""Data normalization: spelling canonicalization and embedding whitening."""
