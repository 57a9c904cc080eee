"""Batch operators over DataFrames: clustering, audits, rankings, sketches and word counts."""
