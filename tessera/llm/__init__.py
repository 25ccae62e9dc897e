"""Operators for preparing training text at scale: mixing, filtering, personal
data, near-duplicates, leaks of test sets, and scoring.  Nothing outside this
subpackage imports it."""
