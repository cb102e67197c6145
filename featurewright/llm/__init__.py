"""Operators for preparing language-model training text.

Each module holds one operator over a table of documents (an id column and a text
column); ``jobs`` holds thin queries that run them on the tables of a data folder.
"""
