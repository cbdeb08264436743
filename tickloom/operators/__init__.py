"""Keyed time series operators that Spark lacks, or whose built-in forms suffer from key skew.

The operators are domain-agnostic: key and time columns are passed as arguments. Keys and timestamps
must not be null, and each key must have at most one row per timestamp.
"""
