"""Derived tables over the flattened log (DataFrame in, DataFrame out)."""
