"""Preparation of text corpora for language-model training.

Operators take and return DataFrames; ``jobs`` applies each of them to the
tables of a folder.
"""
