"""Tables maintained incrementally with Structured Streaming.

Each function starts its queries in a :class:`barframe.streaming.job.LiveJob` and returns the table
that they maintain. Late data is accepted unless the caller sets a limit, and a table's contents do not
depend on arrival order, batch sizes or restarts.
"""
