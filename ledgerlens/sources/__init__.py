"""Readers for inputs with declared schemas, and writers for reports and tables."""
