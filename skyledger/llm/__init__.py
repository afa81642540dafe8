"""Text preprocessing for language-model training: filtering, deduplication, redaction, mixing, packing and sharding.

The operators take DataFrames of documents (``doc_id``, ``text``), vectors or chat turns. Unless documented otherwise,
an operator treats null text as empty, treats duplicate rows as separate records, returns an empty result for empty
input, and overwrites any input column with the same name as an output column. The rest of the library does not depend
on this package.
"""
