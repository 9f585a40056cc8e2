"""DataFrame-to-DataFrame transformations, independent of storage paths.

Unless documented otherwise, operators take silver rows, that is, transactions processed by
:func:`swipelake.operators.features.enrich`. Strings are compared exactly and rows are not
deduplicated.
"""
