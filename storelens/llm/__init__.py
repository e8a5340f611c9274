"""Preparation of language-model training data: archives, text extraction, cleaning, deduplication, mixing, packing.

Every module works on DataFrames of any size and has one ``*_job`` function that
binds it to a folder of tables.
"""
