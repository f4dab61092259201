"""Operators for preparing language-model training data: dedup, filters, tokens, packing, search."""
