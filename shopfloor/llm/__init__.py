"""Training data preparation for language models: tokenization, filtering, deduplication, search and packing.

Operators that add columns overwrite any input column with the same name as an output and preserve all others,
regardless of name. Operators that return a new table ignore unused input columns.
"""
