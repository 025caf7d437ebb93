"""Domain-agnostic DataFrame operators: column names, limits and seeds are passed as arguments.

Every operator treats NaN as a missing value, like null.
"""
