"""Relational operators over DataFrames, shared by batch and streaming jobs."""
