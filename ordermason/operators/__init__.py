"""DataFrame-to-DataFrame transformations that neither read sources nor write outputs.

All are lazy, except those built on :mod:`ordermason.operators.ranges`, which sort eagerly.
"""
