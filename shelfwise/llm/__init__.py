"""Operators that turn raw documents and web pages into language-model training data.

Each module holds one operator with its own interface; ``queries`` applies
them to a folder of tables. The rest of the library does not need this
subpackage.
"""
