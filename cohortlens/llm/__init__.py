"""Text corpus preprocessing for language-model training: extract, filter, deduplicate, scan, score and tokenize.

Operators take and return DataFrames; ``queries`` applies them to the tables in a data directory. The rest of the
library doesn't depend on this package.
"""
