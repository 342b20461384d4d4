"""Operators for preparing text corpora for language-model training.

Each module holds one operator and the job that applies it to a data folder.
"""
