"""Batch jobs that write tables to an output directory and return the main table as persisted.

All jobs are restartable: rerunning an interrupted job on the same directory writes the missing outputs.
"""
