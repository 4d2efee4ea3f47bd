"""Operators that turn crawled text into training data: filters, deduplication, tokens and packing.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables of a folder.
"""
