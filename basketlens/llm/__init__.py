"""Operators that prepare text corpora, vectors and web pages for model training.

Nothing outside this package imports it. Every module holds one operator,
``DataFrame -> DataFrame``; ``jobs`` holds the ready-made queries over a tables folder.
"""
