"""Training data preparation for language models: filtering, deduplication, tokenization, packing and search.

Operators that add columns preserve the input columns, but overwrite any with the same name as an output column.
Nothing else in the library depends on this package.
"""
