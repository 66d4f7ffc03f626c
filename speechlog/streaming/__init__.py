"""Structured Streaming jobs.

Each ``start_...`` function takes streaming DataFrames and an output folder, stores its checkpoints
in that folder alongside its tables, and returns a `runner.StreamJob`. When restarted on the same
folder, a job resumes from its checkpoints without losing or duplicating data.
"""
