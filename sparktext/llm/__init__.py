"""Operators that prepare text for language-model training.

Each module holds one operator with its own options, and a ``*_table``
function that applies it with production settings to a folder of tables.
Nothing outside this subpackage imports it.
"""
