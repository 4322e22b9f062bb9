"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Operators that add columns preserve all input rows and columns, but overwrite an input column with the same name as an
output column. Nothing else in the library depends on this package.
"""
