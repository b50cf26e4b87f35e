"""Operators for preparing text corpora: scoring, counting, mixing, matching, archiving and encoding."""
