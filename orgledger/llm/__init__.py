"""Corpus preparation for language-model training, as Spark jobs over tables of texts.

Each module holds one operator on DataFrames; `jobs` applies them to a data-set folder.
"""
