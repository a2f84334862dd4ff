"""Operators that prepare text for training language models.

Each module holds one operator that takes and returns DataFrames;
:mod:`covisit.llm.queries` applies them to a folder of tables.
"""
