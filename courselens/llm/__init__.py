"""Prepare a text corpus for training: extraction, filtering, deduplication, tokenisation and packing.

Nothing else in the library imports this subpackage.
"""
