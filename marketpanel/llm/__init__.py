"""Prepare a text corpus for language-model training: extract, filter, deduplicate, tokenize.

Nothing else in the library imports this package, so it can be left out of a deployment.
"""
