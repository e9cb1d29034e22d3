"""Operators for building language-model training sets from crawled text.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a folder.  Nothing outside this package imports it.
"""
