"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes DataFrames; :mod:`weblens.llm.queries`
applies them to the tables of a folder.  Tokenizer files are named by path and
must be readable under that path on every executor.
"""
