"""Text preprocessing for language model training: filtering, deduplication, scanning, formatting and tokenization.

The operators take DataFrames and select only the columns they need, so extra input columns never cause
name collisions. `queries` applies each operator to a directory of corpus tables. The rest of the library
doesn't depend on this package.
"""
