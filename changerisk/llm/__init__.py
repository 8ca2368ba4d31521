"""Corpus preparation for training data: filters, deduplication, mixing and sharding.

Every operator takes and returns DataFrames. Nothing outside this package imports it.
"""
