"""Atomic table writes that make a job safe to interrupt and rerun.

These sinks never overwrite or delete a table. Data is written to a hidden staging path and then renamed,
so the file system must support atomic directory renames, as Spark's streaming checkpoints also require.
"""
