"""Classifiers for filtering documents and pages."""
