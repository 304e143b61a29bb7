"""Operators that prepare text for training language models: scoring,
cleaning, de-duplicating, decontaminating, mixing and sharding documents.

Each module holds one operator with its own parameters; ``queries`` applies
them to a folder of tables. Nothing outside this package imports it.
"""
