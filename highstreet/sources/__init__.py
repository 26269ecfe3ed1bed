"""Schemas, readers, writers and storage locations for job data."""
