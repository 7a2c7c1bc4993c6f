"""Operators that prepare web text as language-model training data.

Each module holds one operator on plain DataFrames: filters, near-duplicate
search, benchmark decontamination, tokenisation, sharding, licence scans and
main-text extraction.  ``queries`` applies them to the corpus tables.
"""
