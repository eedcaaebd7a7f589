"""Operators for preparing language-model training data from large text tables."""
