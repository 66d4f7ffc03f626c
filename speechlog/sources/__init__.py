"""Readers and writers for input tables, service folders and job-managed tables."""
