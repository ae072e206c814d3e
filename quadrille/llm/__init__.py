"""Text corpus preparation for language-model training: filtering, deduplication, tokenization, sharding and archiving.

The operators take and return DataFrames, and `quadrille.llm.jobs` runs each of them on a data directory. An operator
that adds columns overwrites input columns of the same name and passes all other columns through.
"""
