"""Operators that prepare text corpora for training language models.

Each module is one operator over DataFrames; ``queries`` applies them to the
tables of a corpus folder.
"""
