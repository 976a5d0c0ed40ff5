"""Corpus operators: each takes and returns DataFrames and never collects the corpus."""
