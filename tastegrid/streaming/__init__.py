"""Structured Streaming jobs.

Each job takes streaming DataFrames and a checkpoint directory, and returns the running query.
When restarted with the same directories, it resumes without losing or duplicating rows. Given a
trigger interval such as ``"1 minute"`` it keeps running; otherwise it processes the available data and stops.
"""
