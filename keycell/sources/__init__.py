"""Readers for the load sources: delimited text files and catalog tables."""
