"""Preparing text for language-model training: filters, de-duplication, tokenizing, packing, archives, search.

Nothing else in the library imports this package.
"""
