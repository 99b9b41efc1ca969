"""Preparation of text corpora for training language models.

Deduplication (exact, near-duplicate, passage and substring level), quality and toxicity
scoring, licence detection, tokenising, packing and archive fixity. ``jobs`` applies each
operator to the corpus tables; the operators themselves take and return DataFrames.
"""
