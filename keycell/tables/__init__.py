"""Catalog tables written by atomic version swaps: keyed tables, cell tables, sequences."""
