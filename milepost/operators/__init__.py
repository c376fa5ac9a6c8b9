"""Reusable DataFrame operators that preserve exact results and parallelism under key skew."""
