"""Preparing text corpora for language-model training.

Each module holds one operator over plain DataFrames and the job that applies it
to a stored table.  Nothing outside this subpackage depends on it.
"""
