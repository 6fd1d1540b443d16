"""Operators that turn raw text corpora into language-model training data.

Each module holds one operator with its own general interface over DataFrames.
``queries`` applies them to a folder of tables. Nothing outside this package
imports it.
"""
