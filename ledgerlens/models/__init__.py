"""Regression of store revenue on city statistics.

City rows stay on the executors. Solvers work on aggregates whose size depends only on the
number of features, and all cross-validation folds share each pass over the data.
"""
