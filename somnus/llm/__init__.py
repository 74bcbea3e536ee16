"""Operators that prepare training corpora for language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a data folder. Operators read only the columns they
name: further columns of an input are ignored, whatever they are called.
"""
