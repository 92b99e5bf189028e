"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` holds the jobs that run
them over a folder of tables.
"""
