"""Retail market analysis: city statistics, store performance and their correlations."""
