"""Batch jobs. Each takes a session and an input folder and returns its result as a DataFrame."""
