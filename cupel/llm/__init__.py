"""Text corpus preprocessing for language model training.

The operators take DataFrames and column names; `cupel.llm.queries` applies each to a directory of
tables. Nothing else in the library depends on this package.
"""
