"""Batch jobs that read and validate their input, then publish tables."""
