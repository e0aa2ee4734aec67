"""Operators that prepare text corpora for training language models.

Each module holds one operator: toxicity scoring, exact vector search, span and
passage removal, source mixing, token counting, quality rules, near-duplicate
groups, sequence packing, language-model scoring, periodic runs, hard negatives and
approximate nearest neighbours.
"""
