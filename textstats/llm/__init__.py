"""Operators that prepare text for training language models.

Each module holds one operator with its own interface; ``queries`` applies
them to a folder of corpus tables. Nothing outside this package imports it.
"""
