"""Batch jobs that take DataFrames and an output directory and are safe to rerun after an interruption."""
