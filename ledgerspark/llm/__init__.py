"""Preparing text corpora for language-model training.

Every module holds one operator as DataFrame functions; ``jobs`` applies them
to a folder of Parquet tables.
"""
