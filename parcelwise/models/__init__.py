"""Regression, feature elimination, imputation and clustering.

Spark aggregates the training rows into summary statistics whose size depends only on the features. Fitted models
score with built-in expressions, so they work on both batch and streaming DataFrames.
"""
