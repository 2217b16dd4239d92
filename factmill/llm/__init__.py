"""Text preprocessing for language model training: extract, filter, deduplicate, encode and pack.

The following rules apply to all operators. Each operator documents its own additional edge cases.

* Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
* Documents are processed whole, in batches of a few megabytes. Each document must fit in memory.
* Empty input produces an empty result with the usual schema.
* Operators that add columns preserve all rows, including duplicates, and all other columns. An
  input column with the same name as an added column is overwritten.
"""
