"""Corpus preparation for language-model training: mixing, cleaning, deduplication and packing.

Every operator takes and returns DataFrames. Functions of (spark, sf_dir)
apply an operator to a whole table of a data folder.
"""
