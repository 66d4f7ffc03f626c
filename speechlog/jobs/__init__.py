"""Idempotent batch jobs. Each takes input paths and an output directory."""
