"""Catalog queries, each a function that takes a ``Catalog`` and returns a DataFrame."""
