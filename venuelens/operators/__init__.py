"""Generic relational and statistical operators over any ``DataFrame``.

They take column names, so the listing plans only compose them.  Each keeps
its work distributed: aggregates are partial then final, scalar statistics are
one-row aggregates broadcast back, and ordered cuts are top-k plans.
"""
