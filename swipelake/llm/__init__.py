"""Text corpus preprocessing for language model training.

The operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column.
Nothing else in the library depends on this package.
"""
