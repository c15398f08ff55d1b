"""Prepare text corpora for language model training: filtering, deduplication, tokenization and sequence packing.

Operators take and return DataFrames. Those named ``with_...`` preserve all input rows and columns and add new
columns, replacing any with the same names. Nothing else in the library depends on this package.
"""
