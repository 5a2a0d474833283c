"""Analytical DataFrame transformations that can be chained with ``DataFrame.transform``.

``bars`` always means daily bars with the columns of :data:`barframe.schemas.DAILY_BARS` and at
most one row per symbol and date. Measures may be null. Results never depend on input row order.
"""
