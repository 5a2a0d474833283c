"""Reusable DataFrame query patterns that handle key skew."""
