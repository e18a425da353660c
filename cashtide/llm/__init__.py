"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Every operator is a function of DataFrames. :mod:`cashtide.llm.jobs` applies each to a directory of tables.
Nothing else in the library depends on this package.
"""
