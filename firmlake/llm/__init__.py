"""Preparation of text corpora for language-model training.

Quality scoring and rules, personal data, near-duplicates, benchmark
contamination, repeated passages, page text, URL rules, source mixing and
token files. Each module is one operator on DataFrames; ``queries`` applies
them to the tables of a folder.
"""
